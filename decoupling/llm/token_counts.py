"""Token counts per section of a document, from one encoding of the whole document.

Encoding each section by itself gives other tokens than training sees. Here a
document is encoded once, every token's span is mapped back to the text, and the
spans are joined to the sections they fall in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from decoupling.llm.batches import text_slices, texts_of
from decoupling.llm.encoding import TextEncoder, shared_model

SCHEMA = "doc_id long, section int, start long, n_chars long, n_tokens long, n_crossing long"

FIRST, LAST = "first", "last"


def _sections(data: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and first byte of every line; a line feed belongs to the line it ends."""
    lines = np.flatnonzero(data == 10) + 1
    owner = np.searchsorted(doc_starts, lines - 1, side="right") - 1
    inside = lines < doc_ends[owner]
    docs = np.concatenate([np.arange(len(doc_starts)), owner[inside]])
    starts = np.concatenate([doc_starts, lines[inside]])
    order = np.lexsort((starts, docs))
    return docs[order], starts[order]


def _counting(model, crossing: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(model.value)
        for batch in text_slices(batches):
            texts = texts_of(batch)
            ids, _ = encoder.encode(texts)
            encoded = [text.encode() for text in texts]
            data = np.frombuffer(b"".join(encoded), np.uint8)
            doc_ends = np.cumsum([len(e) for e in encoded], dtype=np.int64)
            doc_starts = np.append(0, doc_ends[:-1])
            docs, starts = _sections(data, doc_starts, doc_ends)

            # Tokens tile the bytes, and so do sections; of equal starts the last section has the bytes.
            token_ends = np.cumsum(encoder.byte_lengths[ids])
            first = np.searchsorted(starts, token_ends - encoder.byte_lengths[ids], side="right") - 1
            last = np.searchsorted(starts, token_ends - 1, side="right") - 1
            holder = first if crossing == FIRST else last
            n_tokens = np.bincount(holder, minlength=len(starts))
            n_crossing = np.bincount(holder[first != last], minlength=len(starts))

            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            char_starts = chars[starts]
            ends = np.append(starts[1:], len(data))
            section = np.arange(len(docs)) - np.searchsorted(docs, docs)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(docs)),
                    pa.array(section, pa.int32()),
                    pa.array(char_starts - chars[doc_starts[docs]]),
                    pa.array(chars[ends] - char_starts),
                    pa.array(n_tokens),
                    pa.array(n_crossing),
                ],
                names=["doc_id", "section", "start", "n_chars", "n_tokens", "n_crossing"],
            )

    return count


def section_token_counts(docs: DataFrame, crossing: str = FIRST, model_path: str | None = None) -> DataFrame:
    """Tokens of every line of every document, counted in the encoding of the whole document.

    `docs` needs doc_id and text; other columns are ignored. One row per line:
    doc_id, section (from 0), start and n_chars (characters, the line feed included),
    n_tokens, and n_crossing, those of them that reach over a boundary. Such a token
    counts wholly for the line with its first byte, or with its last if `crossing` is
    "last"; so a document's counts always add up to its own. A null or empty text is
    one section without tokens. Repeated rows are counted each by itself.
    """
    if crossing not in (FIRST, LAST):
        raise ValueError(f"crossing must be {FIRST!r} or {LAST!r}, not {crossing!r}")
    model = shared_model(docs.sparkSession, model_path)
    return docs.select("doc_id", "text").mapInArrow(_counting(model, crossing), SCHEMA)
