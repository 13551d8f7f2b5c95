"""Fast token ids of many texts with a byte-level BPE tokenizer.

A byte-level BPE never joins a word with the space after it, so each word with
the space before it has the same ids wherever it stands.  Texts are cut there,
every distinct word is encoded once, and the ids are put together again.
"""

from __future__ import annotations

import os
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space before a space: the tokenizer treats such runs as one, so these texts stay whole.
_RUNS = r"[\s\x0b\x1c-\x1f\x85\p{Z}] "
# Words remembered between batches of a task.
MEMORY_WORDS = 300_000
# Words that are encoded as one text.
ENCODED_TOGETHER = 50


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Definition of a tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts through a bounded memory of words."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.leads = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.leads[number] = token.startswith("Ġ")  # how the vocabulary writes a space
        # Ids of all remembered words in a row, where each word's begin, and each word's number,
        # which ascends, and in how many batches it came.
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.numbers: dict[str, int] = {}
        self.uses = np.empty(0, np.int32)

    def forget_rare(self) -> None:
        """Keep the words that came more than once, at most half of what fits."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > MEMORY_WORDS // 2:
            kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[:MEMORY_WORDS // 2]])
        lengths = np.diff(self.starts)[kept]
        ends = np.cumsum(lengths)
        self.ids = self.ids[np.repeat(self.starts[kept] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        self.starts = np.concatenate(([0], ends))
        chosen = np.zeros(len(self.uses), bool)
        chosen[kept] = True
        self.numbers = {w: n for n, w in enumerate(compress(self.numbers, chosen.tolist()))}
        self.uses = self.uses[kept]

    def encode(self, *texts: str) -> np.ndarray:
        """Ids of the texts in a row, each text encoded by itself."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)

    def remember(self, words: list[str]) -> np.ndarray:
        """Numbers of the distinct words, each encoded with a space before it."""
        if len(self.numbers) > MEMORY_WORDS:
            self.forget_rare()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        missing = list(compress(words, (numbers < 0).tolist()))
        # A run of spaces is one token, so words that would lengthen it are encoded alone.
        joins = np.fromiter((w != "" and not w[-1].isspace() for w in missing), bool, len(missing))
        plain, alone = list(compress(missing, joins.tolist())), list(compress(missing, (~joins).tolist()))
        together = self.encode(*[" " + " ".join(plain[i:i + ENCODED_TOGETHER])
                                 for i in range(0, len(plain), ENCODED_TOGETHER)])
        parts = [together, *[self.encode(" " + w) for w in alone]]
        # Only a word's first token can begin with a space.
        starts, known = np.flatnonzero(self.leads[together]), len(self.ids)
        self.ids = np.concatenate([self.ids, *parts])
        self.starts = np.concatenate([self.starts[:-1], known + starts, known + np.cumsum([len(x) for x in parts])])
        numbers[np.concatenate([new[joins], new[~joins]])] = len(self.numbers) + np.arange(len(new))
        self.numbers.update(zip(plain + alone, range(len(self.numbers), len(self.numbers) + len(new))))
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        self.uses[numbers] += 1
        return numbers

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (and the last one's end)."""
        texts = pc.fill_null(texts, "")
        whole = pa.array(pc.match_substring_regex(texts, _RUNS).to_numpy(zero_copy_only=False))
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.cumsum(counts) - counts
        pieces = lists.flatten()
        coded = pieces.dictionary_encode()
        codes = self.remember(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        # First pieces have no space before them; texts kept whole are a first piece alone.
        heads = [self.encode(t) if t else np.empty(0, np.uint32) for t in
                 pc.if_else(whole, texts, pieces.take(pa.array(firsts))).to_pylist()]
        flat = np.concatenate([self.ids, *heads])
        starts = np.concatenate([self.starts, len(self.ids) + np.cumsum([len(x) for x in heads])])
        codes[firsts] = len(self.starts) - 1 + np.arange(len(heads))
        lengths = np.diff(starts)[codes]
        ends = np.cumsum(lengths)
        # Places fit 32 bits, which halves the largest arrays of a task.
        places = np.repeat((starts[codes] - (ends - lengths)).astype(np.int32), lengths)
        places += np.arange(len(places), dtype=np.int32)
        return flat[places], np.concatenate(([0], ends[np.cumsum(counts) - 1]))
