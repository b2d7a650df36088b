"""Synthetic labelled findings for teams that have no reviewed findings yet.

Real credentials must not be stored as training data. Instead, random strings in public credential
formats, and harmless lookalikes, are embedded in text sampled from the corpus.
Nothing here is, or ever was, a working credential.
"""

import base64
import re
import string
import uuid
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import sanitize_text
from tillvoice.llm.secret_candidates import find_secret_candidates
from tillvoice.llm.selection import sample_by_hash

NUM_EXAMPLES = 12_000

_FINDINGS_SCHEMA = pa.schema(
    {name: pa.string() for name in ("kind", "before", "value", "after")}
    | {"is_secret": pa.bool_()}
)
_PASSAGES, _PASSAGE_CHARS = 1000, 400

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
# Token prefixes used by well-known services.
_TOKEN_PREFIXES = (
    "AIza ASIA ghp_ gho_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-".split()
)
# Names of settings that hold credentials, followed by names of settings that do not.
_SECRET_NAMES = (
    """access_key access_token api_key apikey auth client_secret credential db_pass
    encryption_key pass passphrase passwd password private_key pwd secret secret_access_key
    secret_key session_key signing_key token""".split()
)
_NON_SECRET_NAMES = (
    """author class color contact created date email encoding file format homepage host
    id image license locale name note output path region source title type url user
    version""".split()
)
_DIGEST_NAMES = (
    "checksum commit digest etag integrity md5 request_id revision sha256 uuid".split()
)
_PLACEHOLDERS = (
    """******** $DB_PASSWORD YOUR_API_KEY_HERE changeme config.password os.environ
    placeholder process.env.TOKEN required settings.SECRET_KEY undefined xxxxxxxxxxxxxxxx
    your-token-here""".split()
)


def generate_synthetic_findings(
    docs: DataFrame, num_examples: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate approximately ``num_examples`` labelled findings.

    The columns are ``kind``, ``before``, ``value``, ``after`` and ``is_secret``. Context words come
    from a sample of 1,000 documents, so the model is trained on the languages of the corpus.
    Examples are generated even if the corpus is empty or contains no words.
    """
    text = sanitize_text("text")
    start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - _PASSAGE_CHARS, F.lit(1))) + 1
    )
    excerpts = docs.select("doc_id", F.substring(text, start, _PASSAGE_CHARS))
    passages = sample_by_hash(excerpts, _PASSAGES, "doc_id").drop("doc_id").collect()
    words = [
        word
        for (passage,) in sorted(passages)
        for word in re.findall(r"[^\W\d_]+", passage)
    ]
    words = words or _NON_SECRET_NAMES

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = (
                _ExampleGenerator(seed, words).findings()
                for seed in batch["id"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [row for rows in examples for row in rows], _FINDINGS_SCHEMA
            )

    schema = "kind string, before string, value string, after string, is_secret boolean"
    return docs.sparkSession.range(num_examples, numPartitions=4).mapInArrow(
        generate_batches, schema
    )


class _ExampleGenerator:
    """Generates one synthetic example, deterministically for a given seed."""

    def __init__(self, seed: int, words: list[str]):
        self._random, self._words = Random(seed), words

    def findings(self) -> Iterator[dict]:
        """Yield a labelled finding for each candidate that overlaps the generated value."""
        is_secret = self._random.random() < 0.45
        prefix, value, suffix = self._secret() if is_secret else self._harmless()
        prefix = self._prose() + self._one_of(" ", " ", "\n", ". ") + prefix
        text = (
            prefix
            + value
            + suffix
            + self._one_of(" ", " ", "\n", ", ", ". ")
            + self._prose()
        )
        for kind, start, end, excerpt in find_secret_candidates(text):
            if start < len(prefix) + len(value) and end > len(prefix):
                yield {"kind": kind, **excerpt._asdict(), "is_secret": is_secret}

    def _secret(self) -> tuple[str, str, str]:
        match self._random.randrange(8):
            case 0 | 1:
                return self._assigned(_SECRET_NAMES, self._password())
            case 2 | 3:
                return self._assigned(
                    _SECRET_NAMES, self._one_of(self._key, self._digest)()
                )
            case 4:
                return self._in_url(self._password())
            case 5:
                return (
                    self._one_of("Authorization: Bearer ", "Bearer ", "--key "),
                    self._key(),
                    "",
                )
            case _:
                return "", self._key(), ""

    def _harmless(self) -> tuple[str, str, str]:
        match self._random.randrange(12):
            case 0:
                return self._assigned(_SECRET_NAMES, self._one_of(*_PLACEHOLDERS))
            case 1:
                return self._in_url(self._one_of("password", "pass", *_PLACEHOLDERS))
            case 2 | 3:
                return self._assigned(_DIGEST_NAMES, self._digest())
            case 4:
                return (
                    "data:image/png;base64,",
                    self._base64(),
                    self._one_of("", '"', ")"),
                )
            case 5:
                return self._assigned(self._words, self._joined("", 1, 3))
            case 6 | 7 | 8:
                return self._assigned(_NON_SECRET_NAMES, self._plain_value())
            case _:
                return "", self._plain_value(), ""

    def _key(self) -> str:
        match self._random.randrange(5):
            case 0:
                return self._characters(_ALPHANUMERIC, 20, 64)
            case 1:
                return self._base64()
            case 2:
                parts = (
                    self._characters(_ALPHANUMERIC + "-_", 17, 50) for _ in range(3)
                )
                return "eyJ{}.eyJ{}.{}".format(*parts)
        prefix = self._one_of(*_TOKEN_PREFIXES)
        if prefix.isupper():
            return prefix + self._characters(
                string.ascii_uppercase + string.digits, 16, 16
            )
        account = f"{self._number(10, 13)}-" if prefix.startswith("xox") else ""
        return prefix + account + self._characters(_ALPHANUMERIC, 20, 48)

    def _password(self) -> str:
        if self._random.random() < 0.6:
            return self._characters(
                _ALPHANUMERIC + self._one_of("", "!#$%&*?_-"), 8, 24
            )
        word = self._one_of(str.lower, str.title)(self._joined("", 1, 2))
        return word + self._number(1, 4) + self._one_of("", "!", "#", "$")

    def _digest(self) -> str:
        length = self._one_of(32, 40, 64)
        return self._one_of(self._characters(_HEX, length, length), self._uuid())

    def _plain_value(self) -> str:
        digits, words = self._number, self._joined
        generators = (
            self._uuid,
            lambda: words(" ", 3, 6).title().replace(" ", "") + digits(0, 2),
            lambda: self._one_of(str.lower, str.upper)(
                f"{words('_', 2, 5)}_{digits(1, 4)}"
            ),
            lambda: f"{words('-', 2, 6)}-{digits(1, 8)}",
            lambda: f"/{words('/', 2, 5)}{digits(1, 4)}.{self._one_of('py', 'html', 'txt')}",
            lambda: f"https://{words('.', 1, 2)}.org/{digits(1, 6)}/{words('-', 1, 5)}",
            lambda: f"{words('.', 1, 3)}{digits(0, 3)}@{words('.', 1, 2)}.com",
            lambda: f"20{digits(2, 2)}-0{digits(1, 1)}-1{digits(1, 1)}T1{digits(1, 1)}:30:00Z",
            lambda: ".".join(digits(1, 3) for _ in range(4)),
            lambda: digits(8, 24),
            lambda: words("", 1, 3),
        )
        return self._one_of(*generators)()

    def _assigned(self, names: list[str], value: str) -> tuple[str, str, str]:
        name = self._one_of(str.lower, str.lower, str.upper, str.title)(
            self._random.choice(names)
        )
        quote = self._one_of("", "", '"', "'")
        template = self._one_of("{}=", "{} = ", "{}: ", '"{}": ', "export {}=")
        return template.format(name) + quote, value, quote

    def _in_url(self, value: str) -> tuple[str, str, str]:
        scheme = self._one_of(
            "amqp", "ftp", "https", "mongodb", "mysql", "postgres", "redis"
        )
        return (
            f"{scheme}://{self._joined('', 1, 1)}:",
            value,
            f"@{self._joined('.', 1, 3)}",
        )

    def _prose(self) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(self._words[start : start + self._one_of(0, 6, 6, 6)])

    def _joined(self, separator: str, min_words: int, max_words: int) -> str:
        vocabulary = self._one_of(self._words, _NON_SECRET_NAMES)
        words = self._random.choices(
            vocabulary, k=self._random.randint(min_words, max_words)
        )
        return separator.join(re.sub("[^a-z]", "e", word.lower()) for word in words)

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _number(self, min_digits: int, max_digits: int) -> str:
        return self._characters(string.digits, min_digits, max_digits)

    def _base64(self) -> str:
        return base64.b64encode(
            self._random.randbytes(self._random.randint(18, 60))
        ).decode()

    def _uuid(self) -> str:
        return str(uuid.UUID(bytes=self._random.randbytes(16), version=4))

    def _one_of(self, *options):
        return self._random.choice(options)
