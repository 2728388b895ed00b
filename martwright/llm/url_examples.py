"""A small labelled dataset for bootstrapping a URL classifier until real labels are available.

All URLs are synthetic and use reserved example domains.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.literals import literal_rows

# Names typical of sites to exclude from a training corpus: drugs, gambling, adult content,
# fraud, piracy and link farms.
BLOCKED_NAMES = """
    buy-pills pills-online diet-pills cheap-meds cheap-pharma no-prescription rx-discount
    viagra-shop cialis-deals steroids-sale casino-bonus online-casino best-casino lucky-slots
    free-spins poker-cash jackpot-win sports-betting bet-now roulette-tricks xxx-videos free-porn
    porn-tube adult-cams adult-dating sexy-singles escort-girls hot-webcams payday-loans
    cheap-loans fast-cash get-rich-quick crypto-doubler bitcoin-giveaway forex-signals win-prize
    free-prizes free-gift-cards claim-reward verify-account-login replica-watches cheap-replica
    warez-download crack-keygen serial-keys free-torrents pirate-movies buy-followers
    buy-backlinks seo-spam link-farm click-farm content-farm spam-mailer bulk-spam spam-links
    popup-ads ad-tracker click-here essay-mill
""".split()

# Names typical of benign sites.
ALLOWED_NAMES = """
    city-library university open-courses school-district science-journal research-lab physics
    mathematics history-museum art-gallery national-archive encyclopedia dictionary wiki docs
    developer-guide manual standards software-forum questions daily-news the-herald weather
    public-radio magazine book-reviews poetry theatre orchestra film-club recipes home-cooking
    gardening woodworking knitting hiking-trails travel-notes railway maps town-council parliament
    statistics health-service hospital nursing law-review economics engineering astronomy
    birdwatching chess-club football-league photography language-learning translation community
    foundation northern-heritage other-things station
""".split()

_PREFIXES = ["", "", "www.", "blog.", "m."]
_DOMAINS = ["example.com", "example.org", "example.net"]
_SECTIONS = ["en", "de", "fr", "es", "page", "post"]
_SUFFIXES = ["", "/", ".html"]


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Build rows of ``url`` and ``blocked``, using each name in several hosts and one path.

    Each blocked name shares its URL templates with an allowed name, so the templates do not leak
    the label.
    """
    rng, rows = random.Random(0), []
    for blocked_name, allowed_name in zip(BLOCKED_NAMES, ALLOWED_NAMES, strict=True):
        host = f"{rng.choice(ALLOWED_NAMES)}.{rng.choice(_DOMAINS)}"
        templates = [f"https://{host}/{{}}{rng.choice(_SUFFIXES)}"]
        for domain in _DOMAINS:
            path = (
                f"{rng.choice(_SECTIONS)}/{rng.randrange(1000)}{rng.choice(_SUFFIXES)}"
            )
            templates.append(f"https://{rng.choice(_PREFIXES)}{{}}.{domain}/{path}")
        rows += [(template.format(blocked_name), True) for template in templates]
        rows += [(template.format(allowed_name), False) for template in templates]
        # Most of the web is benign, so label random, uninformative names as allowed.
        rows += [
            (template.format(f"{rng.getrandbits(32):x}"), False)
            for template in templates
        ]
    return literal_rows(spark, rows, "url string, blocked boolean")
