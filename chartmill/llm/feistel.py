"""Keyed permutations of integers and format-preserving permutations of strings.

Implements the generalised Feistel network with cycle walking from Black and Rogaway, "Ciphers with
Arbitrary Finite Domains" (2002), using keyed SHAKE-256 as the round function.
"""

from __future__ import annotations

import hashlib
import math
import unicodedata
from collections.abc import Callable, Sequence

_NUM_ROUNDS = 10
_ALPHABETS: dict[tuple[int, str], str] = {}


class Permutation:
    """A keyed permutation for any domain size, independent for each ``purpose``."""

    def __init__(self, key: bytes, purpose: str, inverse: bool = False) -> None:
        self._keyed = (
            hashlib.sha256(key).digest() + hashlib.sha256(purpose.encode()).digest()
        )
        self._inverse = inverse

    def number(self, value: int, size: int) -> int:
        """Permute ``value`` within the range ``[0, size)``."""
        modulus = math.isqrt(size - 1) + 1
        while (value := self._network(value, size, modulus)) >= size:
            pass
        return value

    def string(
        self,
        text: str,
        alphabets: Sequence[str] | None = None,
        valid: Callable[[str], object] = lambda _: True,
    ) -> str:
        """Permute a valid string, preserving its validity and the alphabet at each position."""
        alphabets = alphabets or [get_alphabet(character) for character in text]
        value, size = 0, math.prod(map(len, alphabets))
        for character, alphabet in zip(text, alphabets):
            value = value * len(alphabet) + alphabet.index(character)
        while True:
            value = self.number(value, size)
            if valid(candidate := _int_to_string(value, alphabets)):
                return candidate

    def _network(self, value: int, size: int, modulus: int) -> int:
        """Apply the Feistel rounds, each offsetting one half by a keyed hash of the other."""
        halves = list(divmod(value, modulus))
        digest_size = modulus.bit_length() // 8 + 16
        for round_index in (
            reversed(range(_NUM_ROUNDS)) if self._inverse else range(_NUM_ROUNDS)
        ):
            message = b"%x %x %x" % (size, round_index, halves[1 - round_index % 2])
            offset = int.from_bytes(
                hashlib.shake_256(self._keyed + message).digest(digest_size), "big"
            )
            halves[round_index % 2] = (
                halves[round_index % 2] + (-offset if self._inverse else offset)
            ) % modulus
        return halves[0] * modulus + halves[1]


def get_alphabet(character: str) -> str:
    """Return the characters that can replace ``character``.

    For a letter or digit, these are the characters in the same Unicode category and block of 128
    code points, such as a-z, A-Z or 0-9. Any other character maps only to itself.
    """
    if not character.isalnum():
        return character
    cache_key = (ord(character) & ~0x7F, unicodedata.category(character))
    if cache_key not in _ALPHABETS:
        block = map(chr, range(cache_key[0], cache_key[0] + 0x80))
        _ALPHABETS[cache_key] = "".join(
            c for c in block if unicodedata.category(c) == cache_key[1]
        )
    return _ALPHABETS[cache_key]


def _int_to_string(value: int, alphabets: Sequence[str]) -> str:
    characters = []
    for alphabet in reversed(alphabets):
        value, digit = divmod(value, len(alphabet))
        characters.append(alphabet[digit])
    return "".join(reversed(characters))
