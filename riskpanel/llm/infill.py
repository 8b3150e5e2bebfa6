"""Fill-in-the-middle training texts: the middle of a text moves behind its end, so that a model learns to fill gaps.

A text is cut at two places into prefix, middle and suffix.  The parts are put
in the order prefix, suffix, middle ("psm") or suffix, prefix, middle ("spm"),
each behind a marker; some texts stay plain.  All texts of a block are
rearranged together: the cuts go into an array of differences, whose running
sum says how far every byte moves.

* Null counts as the empty text; empty texts, and texts that hold a marker already, stay plain.
* Cuts depend on the id alone, so equal rows get equal results; null ids share one draw.
* Texts of any length are rearranged whole; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.columns import with_text_columns

PREFIX, SUFFIX, MIDDLE = (np.frombuffer(m, np.uint8) for m in (b"<P>", b"<S>", b"<M>"))
MARKER = len(PREFIX)
PLAIN, PSM, SPM = range(3)
FORMS = pa.array(["plain", "psm", "spm"])


def draws(doc_id: Column, seed: int = 1, count: int = 4) -> list[Column]:
    """``count`` numbers below 2**32 for each id: 8-digit groups of the SHA-256 of ``seed:id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the place where each begins and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts between consecutive bounds."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).cast(pa.string())


def markers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where markers begin, and the row of each; a marker never reaches into the next row."""
    begin = np.flatnonzero((data[: 1 - MARKER] == PREFIX[0]) & (data[MARKER - 1 :] == PREFIX[-1])) if len(data) >= MARKER else np.empty(0, np.int64)
    begin = begin[np.isin(data[begin + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    row = np.searchsorted(bounds, begin, "right") - 1
    inside = begin + MARKER <= bounds[row + 1]
    return begin[inside], row[inside]


def moved(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Each of ``size`` places plus the shift of the stretch it lies in; stretches begin at ``starts`` and may be empty."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.arange(size) + np.cumsum(steps[:-1])


def rearrange(data: np.ndarray, bounds: np.ndarray, form: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scatter the bytes of every row, cut before two of them, to their places in its form, and add the markers."""
    prefix, middle, suffix = np.diff(np.column_stack([bounds[:-1], cuts, bounds[1:]]), axis=1).T
    new = bounds + MARKER * 3 * np.concatenate([[0], np.cumsum(form != PLAIN)])
    spm, plain = form == SPM, form == PLAIN
    # Where each part's marker stands in the new row; the part follows it.
    marks = np.column_stack([np.where(spm, MARKER + suffix, 0), 2 * MARKER + prefix + suffix, np.where(spm, 0, MARKER + prefix)])
    old = np.column_stack([np.zeros_like(prefix), prefix, prefix + middle])
    shifts = np.where(plain[:, None], 0, marks + MARKER - old) + (new - bounds)[:-1, None]
    starts = bounds[:-1, None] + old
    out = np.empty(new[-1], np.uint8)
    out[moved(starts.ravel(), shifts.ravel(), len(data))] = data
    for column, marker in enumerate((PREFIX, MIDDLE, SUFFIX)):
        out[(new[:-1] + marks[:, column])[~plain, None] + np.arange(MARKER)] = marker
    return out, new


def put_back(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gather the original bytes of every row from their places in its form."""
    plain = form == PLAIN
    begin, row = markers(data, bounds)
    begin = begin[~plain[row]]
    if len(begin) != 3 * np.count_nonzero(~plain):
        raise ValueError("a rearranged text must hold each marker once")
    marks = np.zeros((len(form), 3), np.int64)  # of prefix, middle and suffix
    found = begin.reshape(-1, 3)
    marks[~plain] = np.where((form == SPM)[~plain, None], found[:, [1, 2, 0]], found[:, [0, 2, 1]])
    ends = np.column_stack([np.where(form == SPM, marks[:, 1], marks[:, 2]), bounds[1:], np.where(form == SPM, marks[:, 0], marks[:, 1])])
    sizes = np.where(plain[:, None], 0, ends - marks - MARKER)
    sources = np.where(plain[:, None], bounds[1:, None], marks + MARKER)
    sizes[plain, 0], sources[plain, 0] = np.diff(bounds)[plain], bounds[:-1][plain]
    starts = np.concatenate([[0], np.cumsum(sizes.ravel())])
    old = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    return data[moved(starts[:-1], sources.ravel() - starts[:-1], old[-1])], old


def infill_texts(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, keep_text: bool = True
) -> DataFrame:
    """Add ``infilled``, its ``form``, and the code points of the text (``n``), its prefix and its middle.

    ``plain_percent`` of the texts stay as they are; of the others, ``spm_percent`` begin with the suffix.
    """

    def compute(texts: pa.Array, *drawn: pa.Array) -> list[pa.Array]:
        data, bounds = text_bytes(texts)
        first, second, stay, order = (d.to_numpy() for d in drawn)
        begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of each code point
        before = np.searchsorted(begins[:-1], bounds)
        n = np.diff(before)
        cuts = np.sort(np.column_stack([first % (n + 1), second % (n + 1)]), axis=1)
        form = np.where(order % 100 < spm_percent, SPM, PSM)
        form[(n == 0) | (stay % 100 >= 100 - plain_percent)] = PLAIN
        form[markers(data, bounds)[1]] = PLAIN
        out, new = rearrange(data, bounds, form, begins[before[:-1, None] + cuts])
        plain = form == PLAIN
        return [
            text_array(out, new), FORMS.take(pa.array(form)), pa.array(n, pa.int64()),
            pa.array(cuts[:, 0], pa.int64(), mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain),
        ]

    added = "infilled string, form string, n long, prefix_chars long, middle_chars long"
    return with_text_columns(docs, text, compute, added, keep_text, draws(F.col(doc_id), seed))


def restore_texts(docs: DataFrame, infilled: str = "infilled", form: str = "form", keep_text: bool = True) -> DataFrame:
    """Add ``restored``, the text that ``infilled`` was made of."""

    def compute(texts: pa.Array, forms: pa.Array) -> list[pa.Array]:
        return [text_array(*put_back(*text_bytes(texts), pc.index_in(forms, FORMS).to_numpy()))]

    return with_text_columns(docs, infilled, compute, "restored string", keep_text, [F.col(form)])


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document and restore it again: cut sizes, and digests of both texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    both = restore_texts(infill_texts(docs, keep_text=False))
    return both.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("infilled"), 256).alias("output_sha256"), F.sha2(F.col("restored"), 256).alias("restored_sha256"),
    )
