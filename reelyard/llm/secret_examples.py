"""Synthetic training data for the secret tagger. All credentials are randomly generated and grant no access.

Corpora are unlabelled, and real secrets are too rare to train on. Instead, synthetic secrets and hard negatives
(harmless strings that resemble secrets) are injected into corpus text and into generated config files.
"""

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# A (text, is_secret) pair.
LabelledSegment = tuple[str, bool]

_ALNUM = ascii_letters + digits
_HEX = digits + "abcdef"

# Common credential formats that are recognizable without context: (prefix, alphabet, group lengths, separator).
_KEY_FORMATS = (
    ("AKIA", ascii_uppercase + digits, (16,), ""),
    ("ghp_", _ALNUM, (36,), ""),
    ("glpat-", _ALNUM, (20,), ""),
    ("sk_live_", _ALNUM, (24,), ""),
    ("sk-", _ALNUM, (48,), ""),
    ("xoxb-", _ALNUM, (12, 12, 24), "-"),
    ("AIza", _ALNUM + "_-", (35,), ""),
    ("eyJ", _ALNUM + "_-", (17, 30, 22), "."),
    ("", _ALNUM + "+/", (40,), ""),
    ("", _ALNUM, (28,), ""),
)
_SECRET_NAMES = "password Password pwd passphrase DB_PASSWORD client_secret token auth api_key PRIVATE_KEY credential"
_SECRET_ASSIGNMENT_TEMPLATES = (
    "{name}=|",
    "{name}: |",
    '{name} = "|"',
    "'{name}': '|'",
    "the {name} is |",
    "--{name} |",
)
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer |",
    "Authorization: Basic |",
    "https://{word}:|@{word}.example.com",
)
_NON_SECRET_NAMES = "id user name host path version build commit uuid key token password max_token_length api_url"

# Non-secret templates. Placeholders: "9" is a digit, "f" a hex digit, "w" a word and "W" a capitalized word.
_HARD_NEGATIVE_TEMPLATES = (
    "w.99@w9.example.com",
    "99.999.9.999",
    "+9 (999) 999-9999",
    "9999999999999999",
    "9999-99-99T99:99:99Z",
    "v9.99.9",
    "ffffffff-ffff-ffff-ffff-ffffffffffff",
    "fffffff",
    "https://w.org/w/w-w?w=99",
    "/w/w/w9/w_w.py",
    "wWWW",
    "WW99W",
    "w_w_w",
    "www",
    "w",
    "999",
    "true",
)


def generate_training_example(text: str, rng: random.Random) -> list[LabelledSegment]:
    """Inject one secret and several hard negatives into the text or, occasionally, into a generated config file."""
    words = text.split(" ")
    vocabulary = [word for word in words if word.isalpha()] or [
        _random_string(rng, ascii_lowercase, rng.randint(3, 8))
    ]
    is_config_file = not text or rng.random() < 0.25
    parts = [] if is_config_file else [[(word, False)] for word in words]
    hard_negatives = [
        [(_generate_non_secret(rng, vocabulary, is_config_file), False)]
        for _ in range(4 if is_config_file else 2)
    ]
    for part in [*hard_negatives, _generate_secret(rng, vocabulary)]:
        parts.insert(
            rng.randint(0, len(parts)),
            [*part, (rng.choice(["", "", "", ".", ","]), False)],
        )
    separator = ("\n" if is_config_file else " ", False)
    return [segment for part in parts for segment in (separator, *part)][1:]


def _generate_secret(
    rng: random.Random, vocabulary: list[str]
) -> list[LabelledSegment]:
    prefix, alphabet, group_lengths, separator = rng.choice(_KEY_FORMATS)
    value = prefix + separator.join(
        _random_string(rng, alphabet, length) for length in group_lengths
    )
    if rng.random() < 0.35:
        return [(value, True)]
    if rng.random() < 0.6:
        value = _random_string(
            rng,
            rng.choice([_ALNUM, _HEX, ascii_lowercase + digits]),
            rng.randint(8, 40),
        )
    template = rng.choice(_SECRET_ASSIGNMENT_TEMPLATES + _SECRET_CONTEXT_TEMPLATES)
    before, after = template.format(
        name=rng.choice(_SECRET_NAMES.split()), word=rng.choice(vocabulary)
    ).split("|")
    return [(before, False), (value, True), (after, False)]


def _generate_non_secret(
    rng: random.Random, vocabulary: list[str], force_assignment: bool
) -> str:
    placeholder_values = {
        "9": digits,
        "f": _HEX,
        "w": vocabulary,
        "W": [word.capitalize() for word in vocabulary],
    }
    value = "".join(
        rng.choice(placeholder_values.get(symbol, symbol))
        for symbol in rng.choice(_HARD_NEGATIVE_TEMPLATES)
    )
    if force_assignment or rng.random() < 0.3:
        return (
            rng.choice(_SECRET_ASSIGNMENT_TEMPLATES)
            .format(name=rng.choice(_NON_SECRET_NAMES.split()))
            .replace("|", value)
        )
    return value


def _random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
