"""Synthetic labelled findings for training the secret filter before any real findings have been reviewed.

All values are randomly generated; none is a real credential. Secrets and similar-looking non-secrets are embedded in
sentences built from the corpus vocabulary, then extracted with the same patterns as in a real scan.
"""

import random
import string
import uuid
from collections.abc import Iterator, Sequence

from riskloom.llm.filters.secret_candidates import find_candidate_spans, extract_finding

# Variable names for credentials and for random-looking non-secret values.
_CREDENTIAL_NAMES = (
    "token secret password passwd pwd api_key apiKey access_token accessKey auth_token client_secret secret_key "
    "private_key db_password signing_key credentials"
).split()
_NON_SECRET_NAMES = (
    "commit checksum sha256 sha1 md5 hash digest etag revision request_id trace_id uuid public_key"
).split()
# Common source code words, also used to supplement the dictionary of a prose corpus.
CODE_WORDS = (
    "account client config context create data default environ error file format get handler header index item list "
    "load manager message name number object options path read request response result server service session set "
    "settings string type update user value write"
).split()
_PLACEHOLDERS = (
    "changeme your_api_key_here <your-token> ${SECRET_KEY} {{password}} REDACTED example-secret undefined"
).split()
# Production config paths, paths that typically contain placeholders, and the full list of paths.
_CONFIG_PATHS = ["config/prod.env", "deploy/settings.yaml", "conf/secrets.ini"]
_SAMPLE_PATHS = ["tests/test_client.py", "docs/guide.md", "examples/demo.sh"]
_PATHS = [
    *_CONFIG_PATHS,
    *_SAMPLE_PATHS,
    *"src/app.py lib/index.js package.lock web forum crawl notes.txt".split(),
]
# Published token formats of common services, as (prefix, suffix alphabet, suffix length).
_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_SERVICE_TOKENS = [
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC, 40),
]
_PASSWORD_ALPHABETS = [
    _ALPHANUMERIC + string.digits + "!#$%*",
    _ALPHANUMERIC + string.punctuation + " ",
]
_ASSIGNMENTS = [
    ('{} = "', '"'),
    ("{} = '", "'"),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{} ", ""),
]

Finding = tuple[str, str, str, str, bool]
_Line = tuple[str, str, str]


def generate_synthetic_findings(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[Finding]:
    """Yield up to ``count`` findings as ``(path, before, value, after, is_secret)``, about half of them secrets."""
    generator = _LineGenerator(random.Random(seed), [*words, *CODE_WORDS])
    for index in range(count):
        is_secret = index % 2 == 0
        path, (prefix, value, suffix) = generator.placed_line(is_secret)
        before = f"{generator.prose()} {prefix}".lstrip().encode()
        text = before + f"{value}{suffix} {generator.prose()}".encode()
        for start, end in find_candidate_spans(text):
            if start < len(before) + len(value) and end > len(before):
                yield path, *extract_finding(text, start, end), is_secret
                break


class _LineGenerator:
    """Generates synthetic lines as ``(prefix, value, suffix)`` tuples."""

    def __init__(self, rng: random.Random, words: list[str]):
        self.random, self._words = rng, words

    def placed_line(self, is_secret: bool) -> tuple[str, _Line]:
        """Return a file path and a synthetic line for the given label.

        Unambiguous credentials are secrets under any path. For plain-word passphrases the label depends on the
        path: they are secrets in config files and placeholders in tests and docs.
        """
        choice = self.random.choice
        if self.random.random() < 0.1:
            passphrase = choice(["", "-", "_"]).join(
                self._word() for _ in range(self.random.randint(2, 4))
            )
            return choice(
                _CONFIG_PATHS if is_secret else _SAMPLE_PATHS
            ), self._assigned(_CREDENTIAL_NAMES, passphrase)
        if is_secret:
            return choice([*_PATHS, ""]), self.credential()
        return choice([*_PATHS, *_SAMPLE_PATHS, ""]), self.look_alike()

    def credential(self) -> _Line:
        choice = self.random.choice
        prefix, alphabet, length = choice(_SERVICE_TOKENS)
        service_token = prefix + self._drawn(alphabet, length)
        jwt_parts = [
            start + self._drawn(_ALPHANUMERIC + "-_", choice([33, 43, 70]))
            for start in ("eyJ", "eyJ", "")
        ]
        jwt = ".".join(jwt_parts)
        password = self._drawn(choice(_PASSWORD_ALPHABETS), self.random.randint(8, 20))
        weak_password = (
            self._word().capitalize()
            + self._drawn(string.digits, choice([1, 2, 4]))
            + choice(["", "!", "#"])
        )
        key_body = "\n".join(
            self._drawn(_ALPHANUMERIC + "+/", 64)
            for _ in range(self.random.randint(1, 25))
        )
        assignment = self._assigned(_CREDENTIAL_NAMES, self._random_string())
        return choice(
            [
                *[assignment] * 5,
                self._assigned(_CREDENTIAL_NAMES, choice([service_token, jwt])),
                *[self._assigned(_CREDENTIAL_NAMES, password)] * 2,
                self._assigned(_CREDENTIAL_NAMES, weak_password),
                ("", service_token, ""),
                choice(
                    [
                        ("", jwt, ""),
                        ("Authorization: Bearer ", self._random_string(), ""),
                    ]
                ),
                (
                    f"postgres://{self._word()}:",
                    choice([password, weak_password]),
                    f"@{self._word()}.example/db",
                ),
                (
                    "-----BEGIN PRIVATE KEY-----\n",
                    key_body,
                    "\n-----END PRIVATE KEY-----",
                ),
            ]
        )

    def look_alike(self) -> _Line:
        choice = self.random.choice
        words = [self._word() for _ in range(self.random.randint(2, 5))]
        number = self._drawn(string.digits, self.random.randint(1, 4))
        identifier = choice(
            [
                choice("_-/").join(words) + choice(["", number]),
                words[0]
                + "".join(map(str.capitalize, words[1:]))
                + choice(["", number]),
                "_".join(words).upper(),
                ".".join(words) + choice(["", "()", "["]),
                "".join(words[:2]) + choice(["", "."]),
            ]
        )
        placeholder = choice(
            [
                *_PLACEHOLDERS,
                choice("xX*0") * choice([8, 16, 32, 40]),
                string.ascii_lowercase,
                string.digits * 2,
            ]
        )
        random_uuid = str(uuid.UUID(int=self.random.getrandbits(128), version=4))
        digits = choice("-./").join(
            self._drawn(string.digits, choice([2, 3, 4, 4, 16]))
            for _ in range(choice([1, 3, 4]))
        )
        url = f"https://{words[0]}.example/{'/'.join(words)}/{number}"
        address = choice([f"{words[0]}.{number}@{words[1]}.example", url])
        sentence = choice([" ", " ", ", ", " & "]).join(
            words[: choice([1, 3, 5])] * choice([1, 1, 4])
        ) + choice(["", ".", "?"])
        return choice(
            [
                *[self._assigned(_NON_SECRET_NAMES, self._random_string())] * 3,
                self._assigned(_CREDENTIAL_NAMES, placeholder),
                self._assigned(_CREDENTIAL_NAMES, identifier),
                self._assigned(
                    [*_NON_SECRET_NAMES, *words],
                    choice([identifier, random_uuid, digits, address]),
                ),
                self._assigned(
                    words, choice([sentence, sentence.capitalize(), number])
                ),
                ("", choice([identifier, address]), ""),
                (
                    "",
                    choice(
                        [random_uuid, digits, self._drawn(_HEX, choice([32, 40, 64]))]
                    ),
                    "",
                ),
            ]
        )

    def prose(self) -> str:
        sentence = " ".join(self._word() for _ in range(self.random.randint(0, 6)))
        return self.random.choice(
            [sentence, sentence, sentence.upper(), f"{sentence}.\n"]
        )

    def _assigned(self, names: list[str], value: str) -> _Line:
        name, (prefix, suffix) = self.random.choice(names), self.random.choice(
            _ASSIGNMENTS
        )
        if suffix:
            value = value.replace("\\", "\\\\").replace(suffix[0], "\\" + suffix[0])
        return (
            prefix.format(self.random.choice([name, name, name.upper()])),
            value,
            suffix,
        )

    def _random_string(self) -> str:
        large_alphabets = [_ALPHANUMERIC + extra for extra in ("", "+/", "-_")]
        alphabet = self.random.choice([_HEX, _HEX, _HEX.upper(), *large_alphabets])
        return self._drawn(
            alphabet, self.random.choice([16, 20, 24, 32, 40, 48, 64, 88])
        )

    def _word(self) -> str:
        return self.random.choice(self.random.choice([self._words, CODE_WORDS]))

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.random.choices(alphabet, k=length))
