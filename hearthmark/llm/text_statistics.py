"""Language-independent text quality features that measure similarity to edited prose."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import zstandard

# Byte values by class; the fraction of a text's bytes in each class is a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t",
    "line_break": b"\r\n",
    "full_stop": b".",
    "pause_mark": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=@^_`~\\",
    "markup": b"<>[]{}|/",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [np.isin(range(256), list(class_bytes)) for class_bytes in _BYTE_CLASSES.values()],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

STATISTIC_NAMES = (
    *(f"{class_name}_share" for class_name in _BYTE_CLASSES),
    "log_words",
    "byte_entropy",
    "compressed_share",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def text_statistics(text: bytes) -> list[float]:
    """Compute `STATISTIC_NAMES` over a full UTF-8 text. Ratios with a zero denominator are 0."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(1, len(items)) for items in (text, words, lines))
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    word_counts = Counter(words)
    return [
        *(_BYTE_CLASS_MATRIX @ byte_freqs).tolist(),
        math.log1p(len(words)),
        -float(nonzero_freqs @ np.log2(nonzero_freqs)),
        min(len(text), len(zstandard.compress(text, 1))) / n_bytes,
        int(word_lengths.sum()) / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        np.count_nonzero(word_lengths > 20) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(words) / n_lines,
        len(set(lines)) / n_lines,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    ]
