"""Synthetic text generators and sample documents for tests."""

import random

SYLLABLES = "ba ke di mo lu ra se ti no vu pel gor han wix zum".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(count)]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng = random.Random(str(seed))
    result = text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(result))
        new_word = f"new{seed}x{edit_index}"
        result[position : position + 1] = rng.choice(
            [[new_word], [new_word, result[position]], []]
        )
    return " ".join(result)


LONG_TEXT = generate_text(150_000, "long")

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\r\n", "en", "web", 4),
    (4, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (5, "the same row three times", "en", "web", 24),
    (5, "the same row three times", "en", "web", 24),
    (5, "the same row three times", "en", "web", 24),
    (6, "one id", "en", "web", 6),
    (6, "but two texts", "en", "Web", 13),
    (None, "a row without an id", "en", None, 19),
    (8, "a tie", "en", "books", 5),
    (7, "at ie", "en", "books", 5),
    (-9, "Größe 大きさ 🙂 \u00a0\x00 <|endoftext|>", None, "émigré", None),
    (2**63 - 1, "word", "en", "", 4),
]
CONFLICTING_COLUMN_NAMES = "key row document node size score kept ids n_tokens words label source_size _salt a.b".split()
