"""Synthetic labelled examples for the secret tagger, which must not be trained on real secrets.

Random credentials in common formats are inserted into corpus passages, along with harmless
look-alikes as hard negatives. This also teaches the tagger what the corpus's normal text is like.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple


class Example(NamedTuple):
    """A text and the (start, end) span of each secret in it, in code points."""

    text: str
    spans: Sequence[tuple[int, int]]


# In a format string, <h40> expands to 40 random characters from alphabet h.
_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "U": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "w": string.ascii_letters + string.digits + "-_",
    "p": "!@#$%&*",
}
# Credentials that are identifiable by their prefix, regardless of context.
_PREFIXED_SECRET_FORMATS = """
    AKIA<U16> ASIA<U16> ghp_<a36> gho_<a36> github_pat_<a22>_<a40> glpat-<a20> sk_live_<a24>
    sk-<a48> xoxb-<d12>-<d12>-<a24> AIza<w35> npm_<a36> hf_<a34> SG.<a22>.<a43>
    eyJ<a30>.eyJ<a50>.<w43>
""".split()
# Values that are identifiable as secrets only from context, such as a variable name.
_GENERIC_SECRET_FORMATS = """
    <h32> <h40> <h64> <a16> <a24> <a32> <b40> <b42>== <h8>-<h4>-<h4>-<h4>-<h12> <l6><d2>
    <u1><l6><d4> <u1><l5><d2><p1> <a5><p1><a6> <a10> <U32> <U40>
""".split()
_SECRET_NAMES = """
    password passwd pwd passphrase db_password DB_PASS secret client_secret SECRET_KEY token
    auth_token accessToken refresh_token api_key apiKey API_KEY private_key access_key credentials
    Password auth
""".split()
_SECRET_TEMPLATES = [
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "postgres://admin:{}@db.example.com/main",
    "login --password {}",
    "the password is {}",
]
_NON_SECRET_NAMES = """
    commit sha256 checksum md5 id uuid request_id etag revision version name user host color
    digest hash build title key sort_key rows type
""".split()
_PLACEHOLDERS = """
    None null true required ${SECRET} $TOKEN os.environ getenv() ******** xxxxxxxx your_key_here
    self.token missing str String SecretStr ByteString AccessTokenProvider Optional[str] 0 config[0]
    DEFAULT_VALUE
""".split()
_NON_SECRET_FORMATS = """
    <l6>.<l5>@example.com <l7><d2>@example.org <d3>.<d2>.<d2>.<d3> +<d1>-<d3>-<d3>-<d4> <d16> <d4>
    <d3>-<d2>-<d4> <d4>-<d2>-<d2> https://example.com/<l5>/<d3> v<d1>.<d2>.<d1> <u1><l5><u1><l6>
    <u8> <l4><d2> <l24> <l5>_<l6> <h7> <h8>-<h4>-<h4>-<h4>-<h12> <u2><d4> <l7><p1>
    <u2> <u3> <u2>-<u2> <u3>-<d3> <u3>/<u2> <l4>-<l6> <u1><l4>-<u1><l5> <l3>/<l2> <u1>.<u1>.
    <l9>.<l3> <u1><l3><u1><l4> <u1><l1><u1><l7><u1><l5> <l3><u1><l5><u1><l3>() <u3>_<u6> <d1>_000 <d1>
""".split()
_ASSIGNMENT_TEMPLATES = [
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "{} => '{}';",
]
_PROSE = [
    "Choose a long password and keep it secret, as the token expires after an hour.",
    "The secret of good bread is time. A password manager can help, said Robin in 2019.",
    "Each token is one word of the input; the key idea is explained in section 4.2 (see below).",
    "def load(path):\n    with open(path) as file:\n        return json.load(file)",
    "Your password is incorrect. Please try again, or ask the help desk for new credentials.",
]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples: mostly passages with two insertions, plus some small files."""
    generator = _ExampleGenerator(seed)
    return [generator.example(passages) for _ in range(count)]


class _Secret(str):
    """Marker type for the parts of an example that are labelled as secrets."""


class _ExampleGenerator(random.Random):
    def example(self, passages: Sequence[str]) -> Example:
        if (draw := self.random()) < 0.8:
            parts = self._in_passage(
                self.choice(passages if passages and draw < 0.7 else _PROSE)
            )
        elif draw < 0.94:
            parts = [
                part
                for _ in range(self.randint(1, 5))
                for part in (*self._insertion(), "\n")
            ]
        elif draw < 0.97:
            parts = [
                self._value(["<h64>  <l6>.tar\n", "<h32>  <l8>.zip\n"])
                for _ in range(6)
            ]
        else:
            parts = self._armoured()
        text, spans = "", []
        for part in parts:
            if isinstance(part, _Secret):
                spans.append((len(text), len(text) + len(part)))
            text += part
        return Example(text, spans)

    def _in_passage(self, passage: str) -> list[str]:
        if self.random() < 0.2:
            passage = self.choice([passage.title(), passage.upper()])
        parts = [[word, " "] for word in passage.split(" ")]
        for _ in range(2):
            separator = self.choice([" ", " ", " ", "\n", ". ", ", "])
            parts.insert(self.randint(0, len(parts)), [*self._insertion(), separator])
        return [part for group in parts for part in group][:-1]

    def _insertion(self) -> list[str]:
        if (draw := self.random()) < 0.15:
            return [_Secret(self._value(_PREFIXED_SECRET_FORMATS))]
        if draw < 0.5:
            assignment = self.choice(_ASSIGNMENT_TEMPLATES).format(
                self.choice(_SECRET_NAMES), "{}"
            )
            prefix, suffix = (
                assignment if draw < 0.42 else self.choice(_SECRET_TEMPLATES)
            ).split("{}")
            return [
                prefix,
                _Secret(
                    self._value(2 * _GENERIC_SECRET_FORMATS + _PREFIXED_SECRET_FORMATS)
                ),
                suffix,
            ]
        if draw < 0.7:
            name = self.choice(_NON_SECRET_NAMES)
            formats = _GENERIC_SECRET_FORMATS + _NON_SECRET_FORMATS
            return [
                self.choice(_ASSIGNMENT_TEMPLATES).format(name, self._value(formats))
            ]
        if draw < 0.8:
            name = self.choice(_SECRET_NAMES)
            placeholder = self.choice(_PLACEHOLDERS)
            return [self.choice(_ASSIGNMENT_TEMPLATES).format(name, placeholder)]
        return [
            " ".join(
                self._value(_NON_SECRET_FORMATS) for _ in range(self.randint(1, 4))
            )
        ]

    def _armoured(self) -> list[str]:
        pem_label = self.choice(
            ["RSA PRIVATE KEY", "PRIVATE KEY", "PUBLIC KEY", "CERTIFICATE"]
        )
        body = self._value(["<b64>\n<b64>\n<b64>\n<b22>=="])
        tagged_body = _Secret(body) if "PRIVATE" in pem_label else body
        return [
            f"-----BEGIN {pem_label}-----\n",
            tagged_body,
            f"\n-----END {pem_label}-----",
        ]

    def _value(self, formats: list[str]) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return "".join(self.choices(_ALPHABETS[match[1]], k=int(match[2])))

        return re.sub(r"<(\w)(\d+)>", expand_placeholder, self.choice(formats))
