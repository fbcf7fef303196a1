"""Synthetic labelled snippets for training the default secret tagger.

Real secrets can't be shipped, so every value here is randomly generated in a publicly documented
format. Hard negatives such as checksums, card numbers and placeholders are labelled as non-secret.
"""

from __future__ import annotations

import random
import re
import string

from estate_audit.llm.secret_tagger import Example

# In the templates below, <kind> or <kind low-high> expands to a random value and «...» marks a secret.
_KEY_FORMATS = (
    "AKIA<upper 16-16>",
    "ASIA<upper 16-16>",
    "AIza<base62 35-35>",
    "ghp_<base62 36-36>",
    "gho_<base62 36-36>",
    "glpat-<base62 20-20>",
    "hf_<base62 34-34>",
    "npm_<base62 36-36>",
    "sk-<base62 32-48>",
    "sk_live_<base62 24-32>",
    "xoxb-<digits 11-13>-<digits 11-13>-<base62 24-24>",
    "eyJ<base62 17-33>.eyJ<base62 20-60>.<base62 43-43>",
)
_SECRET_VALUES = (
    "<hex 20-64>",
    "<HEX 20-64>",
    "<base62 12-44>",
    "<base64 32-44>",
    "<key>",
    "<password>",
)
_PASSWORDS = (
    "<base62 8-14>",
    "<Word><digits 1-4><word>",
    "<word><digits 1-4>",
    "<base62 4-7>!<base62 3-6>",
)
_SECRET_NAMES = (
    "password passwd pwd passphrase db_password secret client_secret secret_key token auth_token "
    "access_token api_key apikey apiKey access_key private_key credentials"
)
_OTHER_NAMES = "name user host port version id path region mode checksum sha256 commit etag uuid color"
_OTHER_VALUES = (
    "<word>",
    "<digits 1-10>",
    "<hex 6-64>",
    "<uuid>",
    "<word><digits 1-3>",
    "<url>",
    "true",
)
_PLACEHOLDERS = (
    '""',
    "None",
    "null",
    "os.environ[<quoted_name>]",
    "${<WORD>}",
    "<word>(<word>)",
    '"********"',
)
_ASSIGNMENTS = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "{} = {}",
)

_SECRETS = (
    "«<key>»",
    "«<key>»",
    "«<key>»",
    '"«<key>»"',
    "Authorization: Bearer «<base62 24-60>»",
    "Authorization: Basic «<base62 18-38>==»",
    "<scheme>://<word>:«<base62 8-20>»@<word>.example.com/<word>",
    "the password is «<password>»",
    "\n-----BEGIN RSA PRIVATE KEY-----\n«<base64 64-64>\n<base64 64-64>\n<base62 8-60>=»\n"
    "-----END RSA PRIVATE KEY-----\n",
    "\n-----BEGIN PRIVATE KEY-----\n«<base64 64-64>\n<base62 8-60>»\n-----END PRIVATE KEY-----\n",
)
_HARD_NEGATIVES = (
    "<word>.<digits 1-3>@<word><digits 1-2>.example.org",
    "<digits 1-3>.<digits 1-3>.<digits 1-3>.<digits 1-3>",
    "+<digits 1-2> (<digits 3-3>) <digits 3-3>-<digits 4-4>",
    "<digits 13-19>",
    "<digits 4-4>-<digits 2-2>-<digits 2-2> <digits 2-2>:<digits 2-2>",
    "commit <hex 7-40>",
    "<uuid>",
    "<url>",
    "<word><Word><Word>(<word>_<word>, <word><digits 1-2>)",
    "<WORD><word> <word><word><word><word> <WORD><WORD><WORD>",
    "<Word><Word><Word><Word><digits 0-2>",
    "<word><digits 1-4> <Word><digits 1-4><word>",
    "the <secret_name> is <word>",
    "<word> <secret_name> <word> <word>",
    "<secret_name>: <word> <word> <word>",
    "<secret_name> = <placeholder>",
)

_CHOICES = {
    "key": _KEY_FORMATS,
    "password": _PASSWORDS,
    "placeholder": _PLACEHOLDERS,
    "secret_name": (*_SECRET_NAMES.split(), *_SECRET_NAMES.upper().split()),
    "other_name": (
        *_OTHER_NAMES.split(),
        *_OTHER_NAMES.upper().split(),
        *["<word>"] * 9,
    ),
    "secret_value": _SECRET_VALUES,
    "other_value": _OTHER_VALUES,
    "rule": tuple(
        symbol * count for symbol in string.punctuation for count in (2, 3, 3, 6)
    ),
    "quoted_name": ('"<secret_name>"',),
    "scheme": ("https", "postgres", "mysql", "redis", "amqp"),
    "url": (
        "<scheme>://<word>.example.com/<word>/<base62 4-12>",
        "<scheme>://<word>:<digits 2-4>/",
    ),
    "uuid": ("<hex 8-8>-<hex 4-4>-<hex 4-4>-<hex 4-4>-<hex 12-12>",),
}
_ALPHABETS = {
    "symbols": string.punctuation,
    "digits": string.digits,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "upper": string.ascii_uppercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}
_CASES = {"word": str.lower, "Word": str.title, "WORD": str.upper}
_WORD_SEPARATORS = (
    *[" "] * 12,
    ", ",
    ". ",
    ".\n",
    "\n",
    ": ",
    " | ",
    "!! ",
    "? ",
    " - ",
    "<symbols 1-3> ",
    "<rule> ",
    "<rule> ",
    "-",
    "'",
)
_PAYLOAD_SEPARATORS = (" ", " ", " ", "\n", "\n", ". ", ", ", "; ", "!! ", " | ", ") ")
_TEMPLATE_FIELD = re.compile(r"<(\w+)(?: (\d+)-(\d+))?>")


def generate_synthetic_examples(count: int = 2_400, seed: int = 0) -> list[Example]:
    """Generate filler text around a secret, secret assignment, hard negative or benign setting."""
    rng = random.Random(seed)

    def expand_field(match: re.Match) -> str:
        kind, low, high = match.groups()
        if kind in _ALPHABETS:
            return "".join(
                rng.choices(_ALPHABETS[kind], k=rng.randint(int(low), int(high)))
            )
        if kind in _CASES:
            length = rng.randint(1, rng.choice([6, 9, 12, 24]))
            return _CASES[kind]("".join(rng.choices("etaoinshrdlucmgpw", k=length)))
        return _TEMPLATE_FIELD.sub(expand_field, rng.choice(_CHOICES[kind]))

    def make_filler() -> str:
        words = rng.choices(
            ["<word>", "<Word>", "<WORD>"], [8, 2, 1], k=rng.randint(0, 4)
        )
        expanded = (
            _TEMPLATE_FIELD.sub(expand_field, word + rng.choice(_WORD_SEPARATORS))
            for word in words
        )
        return "".join(word * rng.choices([1, 4], [15, 1])[0] for word in expanded)

    examples = []
    for _ in range(count):
        setting = rng.choice(_ASSIGNMENTS).format("<other_name>", "<other_value>")
        secret_assignment = rng.choice(_ASSIGNMENTS).format(
            "<secret_name>", "«<secret_value>»"
        )
        payload = rng.choice(
            [
                rng.choice(_SECRETS),
                rng.choice(_HARD_NEGATIVES),
                secret_assignment,
                setting,
            ]
        )
        prefix, suffix = (
            rng.choice([make_filler(), make_filler(), make_filler(), f"\n{setting}\n"])
            for _ in range(2)
        )
        template = (
            f"{prefix} {payload}{rng.choice(_PAYLOAD_SEPARATORS)}{suffix}".lstrip(" ")
        )
        examples.append(
            _parse_labelled_example(_TEMPLATE_FIELD.sub(expand_field, template))
        )
    return examples


def _parse_labelled_example(annotated_text: str) -> Example:
    text, spans = "", []
    for i, part in enumerate(re.split("[«»]", annotated_text)):
        if i % 2:
            spans.append((len(text), len(text) + len(part)))
        text += part
    return text, spans
