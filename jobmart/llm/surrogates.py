"""Keyed, format-preserving surrogates for pseudonymising personal data."""

import hashlib
import hmac
import string
from collections.abc import Iterator, Sequence
from itertools import count

from jobmart.llm.mentions import (
    CHECK_DIGIT,
    DIGIT,
    HEX_DIGIT,
    NONZERO_DIGIT,
    Mention,
    compute_iban_check_digits,
    compute_luhn_check_digit,
)
from jobmart.llm.name_lists import GIVEN_NAMES, PHONEMES_BY_SCRIPT

MAX_ATTEMPTS = 16

_NAME_KINDS = ("given_name", "surname")
_DIGITS = {
    DIGIT: string.digits,
    NONZERO_DIGIT: "23456789",
    HEX_DIGIT: "0123456789abcdef",
}
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


class SurrogateKey:
    """Derives hashes and surrogates that cannot be reversed or guessed without the secret."""

    def __init__(self, secret: bytes):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._secret = secret
        # The given-name lists are too small to sample without collisions. A keyed cyclic permutation
        # per script and gender keeps the surrogates distinct and maps no name to itself.
        self._next_name = {}
        for names in GIVEN_NAMES.values():
            cycle = sorted(
                (self.entity("given_name", name), name)
                for name in map(str.lower, names)
            )
            for (entity_hash, _), (_, next_name) in zip(cycle, cycle[1:] + cycle[:1]):
                self._next_name[entity_hash] = next_name

    def entity(self, kind: str, value: str) -> bytes:
        """Return a value's keyed hash, which keeps plaintext out of shuffles and scratch tables."""
        return hmac.digest(self._secret, f"{kind}:{value}".encode(), "sha256")[:16]

    def may_collide(self, entity_hash: bytes) -> bool:
        return entity_hash not in self._next_name

    def surrogate(self, entity_hash: bytes, kind: str, shape: str, attempt: int) -> str:
        """Generate a value of the same kind and shape, or a unique label after ``MAX_ATTEMPTS``."""
        if entity_hash in self._next_name:
            return self._next_name[entity_hash]
        if attempt >= MAX_ATTEMPTS:
            return f"[{kind}-{entity_hash.hex()}]"
        random_ints = self._numbers(entity_hash + bytes([attempt]))

        def choose(choices: Sequence):
            return choices[next(random_ints) % len(choices)]

        if kind in _NAME_KINDS:
            consonants, vowels, endings = PHONEMES_BY_SCRIPT[shape[0]]
            syllables = (
                choose(vowels) + choose(consonants)
                for _ in range(2 + (attempt + 1) // 2)
            )
            return choose(consonants) + "".join(syllables) + endings.get(shape[1], "")
        if kind == "ipv4":
            return ".".join(
                str(choose(_OCTETS[len(octet)])) for octet in shape.split(".")
            )
        value = "".join(
            choose(
                PHONEMES_BY_SCRIPT[char][i % 2]
                if char in PHONEMES_BY_SCRIPT
                else _DIGITS.get(char, char)
            )
            for i, char in enumerate(shape)
        )
        if kind == "iban":
            return (
                value[:2] + compute_iban_check_digits(value[:2], value[4:]) + value[4:]
            )
        return (
            value[:-1] + compute_luhn_check_digit(value[:-1])
            if value.endswith(CHECK_DIGIT)
            else value
        )

    def _numbers(self, label: bytes) -> Iterator[int]:
        seed = hmac.digest(self._secret, b"draw:" + label, "sha256")
        for index in count():
            block = hashlib.blake2b(index.to_bytes(8), key=seed, digest_size=8)
            yield int.from_bytes(block.digest())


def match_original_format(surrogate: str, mention: Mention, original: str) -> str:
    """Apply the original mention's casing, separators and non-sensitive prefix to the surrogate."""
    if surrogate.startswith(f"[{mention.kind}-"):
        return surrogate
    if mention.kind in _NAME_KINDS:
        formatted = surrogate.capitalize()
    else:
        chars = list(original)
        alnum_indices = [i for i, char in enumerate(original) if char.isalnum()]
        for i, char in zip(
            reversed(alnum_indices), filter(str.isalnum, reversed(surrogate))
        ):
            chars[i] = char.upper() if original[i].isupper() else char
        formatted = "".join(chars)
    return formatted.upper() if original.isupper() else formatted
