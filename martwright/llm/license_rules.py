"""Signature rules for licence detection, in descending priority order.

Each line holds a label, a keyword and a regex. Patterns match whole words in normalized text:
lower-cased, with each run of ASCII punctuation or whitespace collapsed to one space, so
"Apache-2.0" becomes ``apache 2 0``. The keyword is a word that every match contains. Labels follow
SPDX identifiers where available. The label ``-`` marks a known false positive.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str | None
    keyword: str
    pattern: str
    confidence: float


_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v ?)?",
    "NUMBERED": "(?:licen[cs]e )?(?:version |ver |v ?)?",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "PUBLISHED": "(?:as published by the free software foundation )?(?:either )?",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
}

_FALSE_POSITIVE_RULES = r"""
-  not        not (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:\S+ ){1,4}?LICENSE
-  not        not (?:yet )?in the public domain
-  longer     no longer (?:licen[cs]ed|released|available) under (?:the )?(?:\S+ ){1,4}?LICENSE
-  compatible    compatible with the (?:\S+ ){1,4}?LICENSE
-  incompatible  incompatible with the (?:\S+ ){1,4}?LICENSE
-  compatible    [al]?gpl compatible
-  unlike     unlike the (?:\S+ ){1,4}?LICENSE
-  domain     public domain names?
-  cc         cc by (?:e ?mail|post|fax|mistake|default)
"""

# Sentences from the licence texts and their standard notices.
_LICENSE_TEXT_RULES = r"""
mit                 hereby        permission is hereby granted free of charge to any person obtaining a copy of this software
mit                 substantial   this permission notice shall be included in all copies or substantial portions
ofl                 font          to any person obtaining a copy of the font software
unicode             unicode       to any person obtaining a copy of the unicode data files
bsl-1.0             organization  permission is hereby granted free of charge to any person or organization obtaining a copy
ncsa                deal          to deal with the software without restriction
x11                 consortium    the name of the x consortium shall not be used in advertising
isc                 fee           distribute this software for any purpose with or without fee is hereby granted provided that
0bsd                fee           distribute this software for any purpose with or without fee is hereby granted the software
hpnd                fee           this software and its documentation for any purpose and without fee is hereby granted
postgresql          fee           for any purpose without fee and without a written agreement is hereby granted
bsd-4-clause        advertising   all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear  patent        no express or implied licenses to any party s patent rights are granted by this license
bsd-3-clause        endorse       neither the names? of (?:\S+ ){1,16}?may be used to endorse or promote products
bsd                 binary        redistribution and use in source and binary forms with or without modification are permitted
apache-2.0          apache        licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0          reproduction  terms and conditions for use reproduction and distribution 1 definitions
apache-1.1          apache        includes software developed by the apache software foundation
openssl             openssl       includes software developed by the openssl project
php                 php           this product includes php software freely available from
zlib                misrepresented  the origin of this software must not be misrepresented
zlib                plainly       altered source versions must be plainly marked as such
unlicense           unencumbered  this is free and unencumbered software released into the public domain
cc0-1.0             waived        has waived all copyright and related or neighbou?ring rights
cc0-1.0             dedicated     dedicated all copyright and related and neighbou?ring rights to this software to the public domain
mpl-2.0             mpl           if a copy of the mpl was not distributed with this file
beerware            beer          you think this stuff is worth it you can buy me a beer in return
json                evil          the software shall be used for good not evil
blessing            blessing      in place of a legal notice here is a blessing
fsfap               royalty       are permitted in any medium without royalty provided the copyright notice and this notice are preserved
fsful               unlimited     the free software foundation gives unlimited permission to copy
gfdl                invariant     with no invariant sections no front cover texts and no back cover texts
agpl-3.0            cooperation   designed to ensure cooperation with the community in the case of network server software
gpl-3.0             copyleft      the gnu general public LICENSE is a free copyleft LICENSE for software
lppl                lppl          this work has the lppl maintenance status
fair                instrument    usage of the works is permitted provided that this instrument is retained
ijg                 jpeg          based in part on the work of the independent jpeg group
commons-clause      sell          the LICENSE does not grant to you the right to sell the software
elastic-2.0         hosted        you may not provide the software to third parties as a hosted or managed service
classpath-exception independent   give you permission to link this library with independent modules
"""

# URLs where licences are published.
_URL_RULES = r"""
apache-2.0     apache           apache org licenses license 2 0
gpl-2.0        gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0        gnu              gnu org licenses gpl 3 0
lgpl-2.1       gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0       gnu              gnu org licenses lgpl 3 0
agpl-3.0       gnu              gnu org licenses agpl(?: 3 0)?
gfdl           gnu              gnu org (?:licenses|copyleft) fdl
mit            opensource       opensource org licenses? mit(?: license)?
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
isc            opensource       opensource org licenses? isc
mpl-2.0        mozilla          mozilla org (?:en us )?mpl 2 0
epl-1.0        eclipse          eclipse org legal epl v10
epl-2.0        eclipse          eclipse org legal epl (?:v20|2 0)
bsl-1.0        boost            boost org license 1 0
ofl            sil              scripts sil org ofl
unlicense      unlicense        unlicense org
lppl           latex            latex project org lppl
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
cc0-1.0        creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by          creativecommons  creativecommons org licenses by
"""

# Licence names that specify a version or variant.
_EXACT_NAME_RULES = r"""
agpl-3.0-or-later  affero    (?:gnu )?affero general public LICENSE PUBLISHEDVERSION3(?: 0)? (?:of the LICENSE )?LATER
agpl-3.0           affero    (?:gnu )?affero (?:general public LICENSE|gpl) PUBLISHEDVERSION3(?: 0)?
agpl-1.0           affero    affero general public LICENSE VERSION1(?: 0)?
lgpl-3.0-or-later  lesser    (?:gnu )?lesser general public LICENSE PUBLISHEDVERSION3(?: 0)? (?:of the LICENSE )?LATER
lgpl-2.1-or-later  lesser    (?:gnu )?lesser general public LICENSE PUBLISHEDVERSION2 1 (?:of the LICENSE )?LATER
lgpl-2.0-or-later  library   (?:gnu )?library general public LICENSE PUBLISHEDVERSION2(?: 0)? (?:of the LICENSE )?LATER
lgpl-3.0           lesser    (?:gnu )?lesser general public LICENSE PUBLISHEDVERSION3(?: 0)?
lgpl-2.1           lesser    (?:gnu )?lesser general public LICENSE PUBLISHEDVERSION2 1
lgpl-2.0           library   (?:gnu )?library general public LICENSE PUBLISHEDVERSION2(?: 0)?
gpl-3.0-or-later   general   (?:gnu )?general public LICENSE PUBLISHEDVERSION3(?: 0)? (?:of the LICENSE )?LATER
gpl-2.0-or-later   general   (?:gnu )?general public LICENSE PUBLISHEDVERSION2(?: 0)? (?:of the LICENSE )?LATER
gpl-3.0            general   (?:gnu )?general public LICENSE PUBLISHEDVERSION3(?: 0)?
gpl-2.0            general   (?:gnu )?general public LICENSE PUBLISHEDVERSION2(?: 0)?
gpl-1.0            general   (?:gnu )?general public LICENSE PUBLISHEDVERSION1(?: 0)?
gpl-3.0            gnu       version 3 of the gnu general public LICENSE
gpl-2.0            gnu       version 2 of the gnu general public LICENSE
agpl-3.0-or-later  agpl      agpl VERSION3(?: 0)? LATER
agpl-3.0           agpl      agpl VERSION3(?: 0)?
agpl-3.0           agplv3    agplv3
lgpl-3.0-or-later  lgpl      lgpl VERSION3(?: 0)? LATER
lgpl-2.1-or-later  lgpl      lgpl VERSION2 1 LATER
lgpl-3.0           lgpl      lgpl VERSION3(?: 0)?
lgpl-2.1           lgpl      lgpl VERSION2 1
lgpl-2.0           lgpl      lgpl VERSION2(?: 0)?
lgpl-3.0           lgplv3    lgplv3
lgpl-2.1           lgplv2    lgplv2 1
gpl-3.0-or-later   gpl       (?:gnu )?gpl VERSION3(?: 0)? LATER
gpl-2.0-or-later   gpl       (?:gnu )?gpl VERSION2(?: 0)? LATER
gpl-3.0            gpl       (?:gnu )?gpl VERSION3(?: 0)?
gpl-2.0            gpl       (?:gnu )?gpl VERSION2(?: 0)?
gpl-3.0-or-later   gplv3     gplv3 LATER
gpl-2.0-or-later   gplv2     gplv2 LATER
gpl-3.0            gplv3     gplv3
gpl-2.0            gplv2     gplv2
gfdl-1.3           gnu       gnu free documentation LICENSE VERSION1 3
gfdl-1.2           gnu       gnu free documentation LICENSE VERSION1 2
gfdl-1.1           gnu       gnu free documentation LICENSE VERSION1 1
apache-2.0         apache    apache (?:software )?LICENSE VERSION2(?: 0)?
apache-2.0         apache    apache VERSION2(?: 0)? LICENSE
apache-2.0         apache    (?:identifier|LICENSE|under) apache 2 0
apache-1.1         apache    apache (?:software )?LICENSE VERSION1 1
apache-1.0         apache    apache (?:software )?LICENSE VERSION1 0
mit-0              mit       mit no attribution(?: LICENSE)?
mit-0              mit       spdx LICENSE identifier mit 0
mit                mit       spdx LICENSE identifier mit
isc                isc       spdx LICENSE identifier isc
zlib               zlib      spdx LICENSE identifier zlib
0bsd               0bsd      0bsd
0bsd               bsd       (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
bsd-1-clause       bsd       (?:bsd 1 clause|(?:1|one) clause bsd)(?: LICENSE)?
bsd-2-clause-patent  bsd     bsd 2 clause (?:plus )?patent(?: LICENSE)?
bsd-2-clause       bsd       (?:bsd 2 clause|(?:2|two) clause bsd)(?: LICENSE)?
bsd-2-clause       bsd       simplified bsd LICENSE
bsd-2-clause       freebsd   freebsd LICENSE
bsd-3-clause-clear bsd       (?:bsd 3 clause clear|clear bsd LICENSE)
bsd-3-clause       bsd       (?:bsd 3 clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause       bsd       (?:new|revised|modified) bsd LICENSE
bsd-4-clause       bsd       (?:bsd 4 clause|(?:4|four) clause bsd)(?: LICENSE)?
bsd-4-clause       bsd       (?:original|old) bsd LICENSE
mpl-2.0            mozilla   mozilla public LICENSE VERSION2(?: 0)?
mpl-1.1            mozilla   mozilla public LICENSE VERSION1 1
mpl-1.0            mozilla   mozilla public LICENSE VERSION1 0
mpl-2.0            mpl       mpl VERSION2 0
mpl-1.1            mpl       mpl VERSION1 1
epl-2.0            eclipse   eclipse public LICENSE VERSION2 0
epl-1.0            eclipse   eclipse public LICENSE VERSION1 0
epl-2.0            epl       epl VERSION2 0
epl-1.0            epl       epl VERSION1 0
cddl-1.1           common    common development and distribution LICENSE (?:cddl )?VERSION1 1
cddl-1.0           common    common development and distribution LICENSE (?:cddl )?VERSION1 0
cddl-1.1           cddl      cddl NUMBERED1 1
cddl-1.0           cddl      cddl NUMBERED1 0
eupl-1.2           european  european union public LICENSE (?:eupl )?VERSION1 2
eupl-1.1           european  european union public LICENSE (?:eupl )?VERSION1 1
eupl-1.2           eupl      eupl NUMBERED1 2
eupl-1.1           eupl      eupl NUMBERED1 1
artistic-2.0       artistic  artistic NUMBERED2 0
artistic-1.0       artistic  artistic NUMBERED1 0
afl-3.0            academic  academic free LICENSE (?:afl )?VERSION3 0
afl-2.1            academic  academic free LICENSE (?:afl )?VERSION2 1
osl-3.0            open      open software LICENSE (?:osl )?VERSION3 0
osl-2.1            open      open software LICENSE (?:osl )?VERSION2 1
ofl-1.1            font      (?:sil )?open font LICENSE VERSION1 1
ofl-1.1            ofl       ofl VERSION1 1
lppl-1.3           latex     latex project public LICENSE (?:either )?VERSION1 3[abc]?
cecill-2.1         cecill    cecill NUMBERED2 1
cecill-b           cecill    cecill b
cecill-c           cecill    cecill c
zpl-2.1            zope      zope public LICENSE (?:zpl )?VERSION2 1
apsl-2.0           apple     apple public source LICENSE VERSION2 0
php-3.01           php       php NUMBERED3 01
bsl-1.0            boost     boost software LICENSE(?: VERSION1 0)?
busl-1.1           business  business source LICENSE(?: VERSION1 1)?
elastic-2.0        elastic   elastic LICENSE VERSION2(?: 0)?
mulanpsl-2.0       mulan     mulan (?:psl|permissive software LICENSE) VERSION2
ogl-uk-3.0         government  open government LICENSE VERSION3(?: 0)?
etalab-2.0         ouverte   licence ouverte (?:open LICENSE )?VERSION2 0
dl-de-by-2.0       datenlizenz  datenlizenz deutschland (?:\S+ )?namensnennung
dl-de-zero-2.0     datenlizenz  datenlizenz deutschland (?:\S+ )?zero
cdla-permissive    community  community data LICENSE agreement permissive
cdla-sharing       community  community data LICENSE agreement sharing
polyform-noncommercial   polyform  polyform NONCOMMERCIAL
polyform-small-business  polyform  polyform small business
cc0-1.0            cc0       cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0            zero      (?:creative commons|cc) zero
cc-by-nc-nd-4.0    cc        cc by nc nd 4 0
cc-by-nc-nd-3.0    cc        cc by nc nd 3 0
cc-by-nc-sa-4.0    cc        cc by nc sa 4 0
cc-by-nc-sa-3.0    cc        cc by nc sa 3 0
cc-by-nc-4.0       cc        cc by nc 4 0
cc-by-nc-3.0       cc        cc by nc 3 0
cc-by-nd-4.0       cc        cc by nd 4 0
cc-by-nd-3.0       cc        cc by nd 3 0
cc-by-sa-4.0       cc        cc by sa 4 0
cc-by-sa-3.0       cc        cc by sa 3 0
cc-by-sa-2.5       cc        cc by sa 2 5
cc-by-sa-2.0       cc        cc by sa 2 0
cc-by-4.0          cc        cc by 4 0
cc-by-3.0          cc        cc by 3 0
cc-by-2.5          cc        cc by 2 5
cc-by-2.0          cc        cc by 2 0
cc-by-nc-nd-4.0    attribution  (?:creative commons )?attribution NONCOMMERCIAL NODERIVATIVES NUMBERED4 0
cc-by-nc-nd-3.0    attribution  (?:creative commons )?attribution NONCOMMERCIAL NODERIVATIVES NUMBERED3 0
cc-by-nc-sa-4.0    attribution  (?:creative commons )?attribution NONCOMMERCIAL SHAREALIKE NUMBERED4 0
cc-by-nc-sa-3.0    attribution  (?:creative commons )?attribution NONCOMMERCIAL SHAREALIKE NUMBERED3 0
cc-by-nc-4.0       attribution  (?:creative commons )?attribution NONCOMMERCIAL NUMBERED4 0
cc-by-nc-3.0       attribution  (?:creative commons )?attribution NONCOMMERCIAL NUMBERED3 0
cc-by-nd-4.0       attribution  (?:creative commons )?attribution NODERIVATIVES NUMBERED4 0
cc-by-nd-3.0       attribution  (?:creative commons )?attribution NODERIVATIVES NUMBERED3 0
cc-by-sa-4.0       attribution  (?:creative commons )?attribution SHAREALIKE NUMBERED4 0
cc-by-sa-3.0       attribution  (?:creative commons )?attribution SHAREALIKE NUMBERED3 0
cc-by-4.0          attribution  creative commons attribution NUMBERED4 0
cc-by-3.0          attribution  creative commons attribution NUMBERED3 0
"""

# Names of a licence or a family of licences.
_NAME_RULES = r"""
cc-by-nc-nd   cc             cc by nc nd
cc-by-nc-sa   cc             cc by nc sa
cc-by-nc      cc             cc by nc
cc-by-nd      cc             cc by nd
cc-by-sa      cc             cc by sa
cc-by         cc             cc by
cc-by-nc-nd   attribution    (?:creative commons )?attribution NONCOMMERCIAL NODERIVATIVES
cc-by-nc-sa   attribution    (?:creative commons )?attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc      attribution    (?:creative commons )?attribution NONCOMMERCIAL
cc-by-nd      attribution    (?:creative commons )?attribution NODERIVATIVES
cc-by-sa      attribution    (?:creative commons )?attribution SHAREALIKE
cc-by-nc      commerciale    (?:creative commons )?attribution pas d utilisation commerciale
cc-by-nd      modification   (?:creative commons )?attribution pas de modification
cc-by-sa      partage        (?:creative commons )?attribution partage dans les mêmes conditions
cc-by         attribution    creative commons attribution
cc-by-nc      namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd      namensnennung  (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa      namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by         namensnennung  creative commons namensnennung
cc-by-nc      atribución     (?:creative commons )?atribución no ?comercial
cc-by-nd      atribución     (?:creative commons )?atribución sin ?derivadas
cc-by-sa      atribución     (?:creative commons )?atribución compartir ?igual
cc-by         commons        creative commons (?:atribución|reconocimiento)
agpl          affero         (?:gnu )?affero (?:general public LICENSE|gpl)
lgpl          general        (?:gnu )?(?:lesser|library) general public LICENSE
gpl           gnu            gnu general public LICENSE
gpl           gnu            licence publique générale gnu
gpl           gnu            licencia pública general (?:de )?gnu
gpl           gnu            gnu (?:gpl|public LICENSE)
gfdl          gnu            gnu (?:free documentation LICENSE|fdl)
gfdl          gnu            gnu lizenz für freie dokumentation
apache        apache         apache (?:software )?LICENSE
apache        apache         (?:apache lizenz|licencia apache|licence apache)
mit           mit            mit (?:style |x11 )?licen[cs]ed?
mit           mit            (?:der mit lizenz|licencia mit|licence mit)
mit           expat          expat LICENSE
x11           x11            x11 LICENSE
bsd           bsd            bsd (?:style )?licen[cs]ed?
isc           isc            isc LICENSE
zlib          zlib           zlib (?:libpng )?LICENSE
libpng        libpng         libpng LICENSE
mpl           mozilla        mozilla public LICENSE
npl           netscape       netscape public LICENSE
epl           eclipse        eclipse public LICENSE
edl           eclipse        eclipse distribution LICENSE
cpl           common         common public LICENSE
cpal          attribution    common public attribution LICENSE
ipl           ibm            ibm public LICENSE
spl           sun            sun public LICENSE
cddl          common         common development and distribution LICENSE
eupl          european       european union public LICENSE
artistic      artistic       artistic LICENSE (?:or|and) the (?:gnu )?gpl
artistic      perl           under the same terms as perl itself
afl           academic       academic free LICENSE
osl           open           open software LICENSE
ecl           educational    educational community LICENSE
ms-pl         microsoft      microsoft public LICENSE
ms-rl         microsoft      microsoft reciprocal LICENSE
rpl           reciprocal     reciprocal public LICENSE
upl           permissive     universal permissive LICENSE
ncsa          ncsa           (?:university of illinois )?ncsa open source LICENSE
psf           python         python software foundation LICENSE
php           php            php LICENSE
ruby          ruby           ruby (?:s )?LICENSE
vim           vim            vim LICENSE
postgresql    postgresql     postgresql LICENSE
openssl       openssl        openssl LICENSE
openldap      openldap       openldap public LICENSE
sleepycat     sleepycat      sleepycat (?:public )?LICENSE
ftl           freetype       freetype (?:project )?LICENSE
erlpl         erlang         erlang public LICENSE
qpl           q              q public LICENSE
lpl           lucent         lucent public LICENSE
nasa          nasa           nasa open source agreement
zpl           zope           zope public LICENSE
apsl          apple          apple public source LICENSE
w3c           w3c            w3c (?:software |document )(?:and document |notice and )?LICENSE
unicode       unicode        unicode (?:inc )?LICENSE
lppl          latex          latex project public LICENSE
ofl           font           (?:sil )?open font LICENSE
ufl           ubuntu         ubuntu font LICENSE
blueoak       oak            blue oak model LICENSE
hippocratic   hippocratic    hippocratic LICENSE
sspl          server         server side public LICENSE
cern-ohl      cern           cern (?:open hardware LICENSE|ohl)
odbl          database       (?:open data commons )?open database LICENSE
odc-by        commons        open data commons attribution LICENSE
pddl          dedication     public domain dedication and LICENSE
ogl           government     open government LICENSE
opl           publication    open publication LICENSE
lal           art            (?:free art LICENSE|licence art libre)
openrail      rail           (?:creativeml|bigscience) open rail
commons-clause  clause       commons clause
beerware      beer           beer ware LICENSE
"""

# Bare abbreviations, and rights statements that do not name a licence.
_HINT_RULES = r"""
agpl              agpl         agpl
lgpl              lgpl         lgpl
gpl               gpl          (?:under (?:the )?gpl|gpl licen[cs]ed?)
gfdl              gfdl         gfdl
cddl              cddl         cddl
eupl              eupl         eupl
cecill            cecill       cecill
odbl              odbl         odbl
sspl              sspl         sspl
wtfpl             wtfpl        wtfpl
openrail          openrail     openrail
unlicense         unlicense    (?:the|identifier) unlicense
creative-commons  commons      creative commons
public-domain     domain       (?:in|into|to) the public domain
public-domain     gemeinfrei   gemeinfrei
public-domain     domaine      dans le domaine public
public-domain     dominio      (?:de|en el) dominio público
proprietary       reserved     all rights reserved
proprietary       vorbehalten  alle rechte vorbehalten
proprietary       droits       tous droits r(?:é|É|e)serv(?:é|É|e)s
proprietary       reservados   todos los derechos reservados
proprietary       reservados   todos os direitos reservados
proprietary       riservati    tutti i diritti (?:sono )?riservati
proprietary       voorbehouden alle rechten voorbehouden
proprietary       confidential (?:proprietary and confidential|confidential and proprietary)
proprietary       prohibited   unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){0,8}?prohibited
proprietary       reproduced   no part of this (?:\S+ ){1,3}?may be reproduced
proprietary       agreement    end user LICENSE agreement
non-commercial    only         for (?:personal )?NONCOMMERCIAL (?:use|purposes) only
research-only     only         for (?:academic|research|educational) (?:use|purposes) only
no-ai-training    train        (?:may|must|shall) not be used to train (?:\S+ ){0,3}?models?
no-ai-training    mining       reserved including (?:those |rights )?for text and data mining
"""


def _rules(table: str, confidence: float) -> list[LicenseRule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        LicenseRule(None if label == "-" else label, keyword, pattern, confidence)
        for label, keyword, pattern in lines
    ]


RULES = [
    *_rules(_FALSE_POSITIVE_RULES, 0.0),
    *_rules(_LICENSE_TEXT_RULES, 1.0),
    *_rules(_URL_RULES, 0.95),
    *_rules(_EXACT_NAME_RULES, 0.9),
    *_rules(_NAME_RULES, 0.75),
    *_rules(_HINT_RULES, 0.5),
]
