"""A keyed pseudorandom permutation over an arbitrary integer range, using a Feistel network."""

from collections.abc import Sequence
from hashlib import blake2b, shake_256
from math import isqrt, prod

ROUNDS = 10


class FeistelPermutation:
    """Keyed permutation of `range(size)`, distinct for each combination of `tweak` and `size`.

    A value is split into two digits in base ceil(sqrt(size)), and each round adds a keyed hash of
    one digit to the other. Out-of-range results are permuted again until they are in range (cycle
    walking; see Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size, self._base = size, isqrt(size - 1) + 1
        self._width = self._base.bit_length() // 8 + 1
        self._keyed = shake_256(blake2b(key).digest() + f"{tweak}\0{size:x}\0".encode())

    def successor(self, value: int, step: int = 1) -> int:
        """Return the value `step` positions ahead in the keyed order, which avoids fixed points."""
        return self.backward((self.forward(value) + step) % self._size)

    def forward(self, value: int) -> int:
        while True:
            high, low = divmod(value, self._base)
            for round_idx in range(ROUNDS):
                high, low = low, (high + self._noise(round_idx, low)) % self._base
            if (value := high * self._base + low) < self._size:
                return value

    def backward(self, value: int) -> int:
        while True:
            high, low = divmod(value, self._base)
            for round_idx in reversed(range(ROUNDS)):
                high, low = (low - self._noise(round_idx, high)) % self._base, high
            if (value := high * self._base + low) < self._size:
                return value

    def _noise(self, round_idx: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_idx]) + half.to_bytes(self._width))
        return int.from_bytes(hasher.digest(self._width + 16))


def permute_symbols(
    key: bytes,
    tweak: str,
    symbols: Sequence[str],
    alphabets: Sequence[Sequence[str]],
    step: int,
) -> list[str]:
    """Permute a sequence as a single mixed-radix integer, keeping each symbol in its alphabet."""
    value = 0
    for symbol, alphabet in zip(symbols, alphabets):
        value = value * len(alphabet) + alphabet.index(symbol)
    value = FeistelPermutation(key, tweak, prod(map(len, alphabets))).successor(
        value, step
    )
    permuted = []
    for alphabet in reversed(alphabets):
        value, index = divmod(value, len(alphabet))
        permuted.append(alphabet[index])
    return permuted[::-1]
