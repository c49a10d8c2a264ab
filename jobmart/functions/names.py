"""Company name normalisation and fuzzy matching keys."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, nullif, regexp_replace, trim

# Italian and common foreign legal forms, with accents, dots and spaces removed.
LEGAL_FORMS = (
    "societaaresponsabilitalimitata",
    "societaperazioni",
    "societacooperativa",
    "soccoop",
    "coop",
    "scarl",
    "scrl",
    "srls",
    "srl",
    "sapa",
    "spa",
    "snc",
    "sas",
    "onlus",
    "gmbh",
    "ltd",
    "llc",
    "inc",
)
_LEGAL_SUFFIX_PATTERN = " (?:{})\\z".format(
    "|".join(" ?".join(form) for form in LEGAL_FORMS)
)

_HASH_BASE = 0x2545F4914F6CDD1D
# Sentinels outside the Unicode range that mark a missing character and a transposed pair.
_GAP, _SWAPPED = 1 << 21, 1 << 22


def _normalise_unicode(names: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_normalize(names, "NFKD"))


def normalise_name(column: str) -> Column:
    """Normalise a name to lowercase NFKD and strip accents, punctuation and any legal suffix.

    A name with no letters or digits is returned unchanged. Spark has no Unicode normalisation, so
    that step runs in an Arrow UDF; apply this to distinct names rather than to every posting.
    """
    unaccented = regexp_replace(
        arrow_udf(_normalise_unicode, "string")(column), r"\p{M}", ""
    )
    words = trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
    return coalesce(
        nullif(regexp_replace(words, _LEGAL_SUFFIX_PATTERN, ""), lit("")), column
    )


def typo_patterns(key_col: str) -> Column:
    """Return a key's single-edit hashes as an array of ``(pattern, word_length)`` structs.

    Two keys share a pattern if they differ by one substitution, insertion, deletion or adjacent
    transposition. Digits are never treated as typos. ``word_length`` is the length of the word at
    the edit position. All patterns derive from one rolling hash, so the cost is linear in the key
    length.
    """

    @arrow_udf("array<struct<pattern: long, word_length: long>>")
    def compute_patterns(keys: pa.Array) -> pa.Array:
        arrays = [_compute_typo_patterns(key) for key in keys.to_pylist()]
        structs = pa.StructArray.from_arrays(
            list(np.hstack(arrays)), ["pattern", "word_length"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(len(arr.T) for arr in arrays)]), structs
        )

    return compute_patterns(key_col)


def _compute_typo_patterns(key: str) -> np.ndarray:
    codes = np.append(np.frombuffer(key.encode("utf-32-le"), np.uint32), 0).astype(
        np.int64
    )
    powers = np.cumprod(np.full(len(codes), _HASH_BASE))
    prefix_hashes = np.cumsum(codes * powers) - codes * powers
    key_hash = prefix_hashes[-1]
    next_codes = np.roll(codes, -1)
    insertions = prefix_hashes + _GAP * powers + (key_hash - prefix_hashes) * _HASH_BASE
    substitutions = key_hash + (_GAP - codes) * powers
    low = np.minimum(codes, next_codes)
    high = np.maximum(codes, next_codes)
    transpositions = (
        key_hash + (_SWAPPED + low - codes + (high - next_codes) * _HASH_BASE) * powers
    )

    lengths = [len(word) for word in key.split(" ")]
    word_length = np.repeat(lengths, np.add(lengths, 1))
    # An edit at a space affects both adjacent words, so sum their lengths.
    word_length += np.where(codes == ord(" "), np.roll(word_length, -1), 0)
    can_substitute = np.array([*(not char.isnumeric() for char in key), False])
    can_transpose = can_substitute & np.roll(can_substitute, -1)
    valid_mask = np.concatenate(
        (np.ones(len(codes), bool), can_substitute, can_transpose)
    )
    patterns = np.concatenate((insertions, substitutions, transpositions))
    return np.stack((patterns, np.tile(word_length, 3)))[:, valid_mask]
