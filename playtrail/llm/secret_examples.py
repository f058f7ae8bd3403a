"""Training examples for the secret tagger: random credentials and hard negatives injected into text.

Real secrets are unlabelled and should not be collected, so the tagger is trained on synthetic ones.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from itertools import accumulate
from random import Random

Span = tuple[int, int]

_LETTERS = string.ascii_lowercase
_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_CAPITALS = string.ascii_uppercase + string.digits

_PROSE = (
    "the a of to and in is it for with as was on this that you we can will not please new user account server"
    " change reset keep your password secret token key access private login safe never share required expired"
    " file value request header basic bearer configuration authentication implementation documentation"
).split()
_NAMES = "admin alice app backup build data deploy main orders report root service shop test web".split()
_SECRET_WORDS = "password passwd pwd pass passphrase secret token apikey".split()
_SECRET_KEYS = (
    _SECRET_WORDS
    + (
        "api_key credential credentials auth access_key secret_key private_key client_secret db_pass auth_token"
        " session_key X-Api-Key"
    ).split()
)
_PLAIN_KEYS = "name user host port id version path url email date level timeout file type color size".split()
# API key prefixes used by well-known services.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
)


class ExampleGenerator:
    """Generates labelled texts, deterministically for a given ``seed``."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)

    def example(self, base_text: str | None = None) -> tuple[str, list[Span]]:
        """Return a text and its secret spans: a config file, or ``base_text`` with a snippet injected."""
        if self._random.random() < 0.15:
            lines = [
                self._one_of(self._secret_setting, self._plain_setting)
                for _ in range(5)
            ]
            parts = [part for line in lines for part in (*line, "\n")]
            return _join_with_secret_spans(parts, range(1, len(parts), 4))
        base_text = base_text or " ".join(self._random.choices(_PROSE, k=20))
        boundaries = [
            i + 1 for i, character in enumerate(base_text) if character.isspace()
        ]
        insert_at = self._random.choice([0, *boundaries])
        generators = (self._secret_setting, self._plain_setting, self._bare_value) * 2
        prefix, secret, suffix = self._one_of(
            *generators, self._secret_in_words, self._bare_key, self._key_block
        )
        suffix += self._random.choice((" ", " ", "\n", ". ", ", ", "!! ", "; "))
        return _join_with_secret_spans(
            [base_text[:insert_at] + prefix, secret, suffix + base_text[insert_at:]],
            [1],
        )

    def _secret_setting(self) -> tuple[str, str, str]:
        prefix, suffix = self._assignment(_SECRET_KEYS)
        return (
            prefix,
            self._one_of(self._password, self._random_key, self._service_key),
            suffix,
        )

    def _plain_setting(self) -> tuple[str, str, str]:
        if self._random.random() < 0.2:
            prefix, suffix = self._assignment(_SECRET_KEYS)
            value = self._random.choice(
                ("None", "null", "true", "${SECRET}", "<your key>", "[SECRET]", "**")
            )
        else:
            (prefix, suffix), value = (
                self._assignment(_PLAIN_KEYS),
                self._harmless_value(),
            )
        return prefix + value + suffix, "", ""

    def _secret_in_words(self) -> tuple[str, str, str]:
        choice = self._random.choice
        header = f"{choice(('Authorization: ', ''))}{choice(('Bearer', 'Basic'))} "
        url_prefix = f"{choice(('postgres', 'mysql', 'https'))}://{choice(_NAMES)}:"
        sentence = f"{choice(('the', 'my', 'your'))} {choice(_SECRET_WORDS)} is "
        return choice(
            (
                (header, self._one_of(self._random_key, self._service_key), ""),
                (
                    url_prefix,
                    self._password(signs=""),
                    f"@{choice(_NAMES)}.example.com/",
                ),
                (sentence, self._one_of(self._password, self._random_key), ""),
                (
                    f"--{choice(_SECRET_WORDS)} ",
                    self._one_of(self._password, self._random_key),
                    "",
                ),
            )
        )

    def _bare_key(self) -> tuple[str, str, str]:
        return "", self._service_key(), ""

    def _bare_value(self) -> tuple[str, str, str]:
        return self._harmless_value(), "", ""

    def _key_block(self) -> tuple[str, str, str]:
        key_type = self._random.choice(("", "RSA ", "EC ", "OPENSSH "))
        lines = [self._draw(_BASE64, 64) for _ in range(self._random.randint(1, 4))]
        body = "\n".join([*lines, self._draw(_BASE64, 8, 60)])
        return (
            f"-----BEGIN {key_type}PRIVATE KEY-----\n",
            body,
            f"\n-----END {key_type}PRIVATE KEY-----",
        )

    def _assignment(self, keys: Sequence[str]) -> tuple[str, str]:
        choice = self._random.choice
        key = choice((str.lower, str.lower, str.upper, str.title))(choice(keys))
        quote = choice(("", "", '"', "'"))
        return choice((f"{key}=", f"{key} = ", f"{key}: ", f'"{key}": ')) + quote, quote

    def _password(self, signs: str = "!#$%&*") -> str:
        word = self._random.choice((str.lower, str.title))(self._draw(_LETTERS, 4, 9))
        symbol = self._draw(signs or _ALPHANUMERIC, 0, 1)
        random_password = (
            self._draw(_ALPHANUMERIC, 4, 8) + symbol + self._draw(_ALPHANUMERIC, 4, 8)
        )
        return self._random.choice(
            (word + self._draw(string.digits, 1, 4), random_password)
        )

    def _random_key(self) -> str:
        return self._draw(
            self._random.choice((_HEX, _ALPHANUMERIC, _BASE64, _CAPITALS)), 12, 48
        )

    def _service_key(self) -> str:
        api_key = self._random.choice(_KEY_PREFIXES) + self._draw(_ALPHANUMERIC, 20, 48)
        jwt = "eyJ" + ".".join(
            self._draw(_ALPHANUMERIC + "-_", 20, 50) for _ in range(3)
        )
        aws_key_id = self._random.choice(("AKIA", "ASIA")) + self._draw(_CAPITALS, 16)
        return self._random.choice((api_key, api_key, api_key, jwt, aws_key_id))

    def _harmless_value(self) -> str:
        randint = self._random.randint
        name = self._random.choice(_NAMES)
        return self._random.choice(
            (
                "-".join(self._draw(_HEX, size) for size in (8, 4, 4, 4, 12)),
                f"{self._draw(_LETTERS, 2, 8)}.{randint(1, 99)}@{name}{randint(1, 9)}.example.com",
                f"+{randint(1, 49)} ({randint(100, 999)}) {randint(100, 999)}-{randint(1000, 9999)}",
                ".".join(str(randint(0, 255)) for _ in range(randint(2, 4))),
                f"{randint(1990, 2030)}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(0, 23):02}:30:00Z",
                f"https://www.example.com/{name}/v{randint(1, 9)}/index.html?page={randint(1, 99)}",
                "".join(
                    word.title()
                    for word in self._random.choices(_PROSE + _NAMES, k=randint(2, 5))
                ),
                self._draw(_LETTERS, 8, 30),
                self._draw(_LETTERS, 3, 30).upper(),
                self._draw(string.digits, 1, 18),
                f"{name}{randint(1, 2030)}",
                name,
            )
        )

    def _draw(self, alphabet: str, min_len: int, max_len: int = 0) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_len, max(min_len, max_len))
            )
        )

    def _one_of(self, *generators: Callable):
        return self._random.choice(generators)()


def _join_with_secret_spans(
    parts: Sequence[str], secret_indices: Sequence[int]
) -> tuple[str, list[Span]]:
    offsets = list(accumulate(map(len, parts), initial=0))
    return "".join(parts), [
        (offsets[i], offsets[i + 1]) for i in secret_indices if parts[i]
    ]
