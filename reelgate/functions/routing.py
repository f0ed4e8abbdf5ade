"""Computes the partition that Kafka's default partitioner assigns to a key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    when,
)

# The 32-bit MurmurHash2 multiplier and the seed used by Kafka.
_MULTIPLIER = 0x5BD1E995
_SEED = 0x9747B28C


def home_partition(key_bytes: Column, num_partitions: int) -> Column:
    return (murmur2(key_bytes).bitwiseAND(0x7FFFFFFF) % num_partitions).cast("int")


def murmur2(data: Column) -> Column:
    """Compute the unsigned 32-bit MurmurHash2 of a binary column. No intermediate value overflows a bigint."""
    size = length(data).cast("long")
    byte_swapped = regexp_replace(F.hex(data), "(..)(..)?(..)?(..)?", "$4$3$2$1")
    words = regexp_extract_all(byte_swapped, lit(".{1,8}"), 0)

    def mix_word(acc: Column, hex_word: Column) -> Column:
        word = conv(hex_word, 16, 10).cast("long")
        full_word_hash = _multiply_uint32(acc).bitwiseXOR(
            _multiply_uint32(_xor_shift(_multiply_uint32(word), 24))
        )
        return when(length(hex_word) == 8, full_word_hash).otherwise(
            _multiply_uint32(acc.bitwiseXOR(word))
        )

    return aggregate(
        words,
        size.bitwiseXOR(_SEED),
        mix_word,
        lambda acc: _xor_shift(_multiply_uint32(_xor_shift(acc, 13)), 15),
    )


def _multiply_uint32(value: Column) -> Column:
    return (value * _MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(shiftright(value, bits))
