"""Count the tokens of whole texts without merging the characters of every word.

Most words of a text are entries of the tokenizer's vocabulary. An entry is one token only if the merge
rules lead to it, so each is tried once, before the run: those that encode alone to themselves are the
whole tokens. In a text, a word among them counts as one token at once; only the rest goes through the
merge rules. Counts of recent stretches between spaces are remembered, so a common word is looked at
once per task.

The result is that of the library's own encoder, token strings inside texts included. Where a tokenizer
does not allow the shortcut (white space that becomes part of tokens, other models than BPE, added
tokens that match only after normalisation), the encoder itself counts.

Defined results for odd rows: NULL and empty texts have 0 tokens; repeated rows and rows without an id
are counted like others. Other columns are ignored. No text is cut, whatever its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

#: Texts that show whether a space always ends a token and leaves no trace in the next one.
PROBES = ("a b", "a  b", " a b ", "a \n b", "a. 1")
#: Stretches whose counts a task remembers, and the length up to which it does.
REMEMBERED = 1 << 18
SHORT = 64


class TokenCounter(dict):
    """Token counts by stretch of text; a stretch is counted when it is first looked up."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self.added = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)")
        self.by_word = (
            isinstance(tokenizer.model, models.BPE)
            and tokenizer.pre_tokenizer is not None
            and not any(t.normalized or re.search(r"\s", t.content) for t in added)
            and all(self._ids(p) == [i for part in p.split() for i in self._ids(part)] for p in PROBES)
        )
        self.whole = whole_tokens(tokenizer) if self.by_word else frozenset()

    def __reduce__(self) -> tuple:
        return _restored, (self.tokenizer, self.added, self.by_word, self.whole)

    def __missing__(self, stretch: str) -> int:
        found = self._count(stretch)
        if len(stretch) <= SHORT:
            self[stretch] = found
        return found

    def count(self, text: str) -> int:
        if not self.by_word:
            return len(self._ids(text))
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _count(self, stretch: str) -> int:
        if self.added.search(stretch):
            return len(self._ids(stretch))
        if self.tokenizer.normalizer:
            stretch = self.tokenizer.normalizer.normalize_str(stretch)
        merge = self.tokenizer.model.tokenize
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(stretch)
        return sum(1 if word in self.whole else len(merge(word)) for word, _ in words)


def _restored(tokenizer: Tokenizer, added: re.Pattern, by_word: bool, whole: frozenset[str]) -> TokenCounter:
    counter = TokenCounter.__new__(TokenCounter)
    counter.tokenizer, counter.added, counter.by_word, counter.whole = tokenizer, added, by_word, whole
    return counter


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The words, as the pre-tokenizer gives them, that the merge rules turn into a single token."""
    model = tokenizer.model
    end = model.end_of_word_suffix or ""
    words = {entry.removesuffix(end) for entry in tokenizer.get_vocab(with_added_tokens=False)}
    return frozenset(word for word in words if word and len(model.tokenize(word)) == 1)


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens of every document, by the tokenizer in a .json file."""
    # Its size is that of the vocabulary, whatever the number of documents.
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(Tokenizer.from_file(tokenizer_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [counter.value.count(text.as_py()) for text in batch.column(2)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text
    ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
