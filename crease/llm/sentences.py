"""Removing lines and sentences that an earlier place of the corpus has, whatever their case and spacing."""

from __future__ import annotations

import hashlib
import re
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.stored import stored

LINE = re.compile(r"[^\n]+")
#: A sentence ends with its line or after a full stop, an exclamation or question mark before white space.
SENTENCE_END = re.compile(r"[.!?]+(?=\s)")
#: Vowel signs and accents of their own belong to words; without them, different words of many scripts look alike.
MARKS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] == "M")
WORD = re.compile(rf"[\w{MARKS}]+")
#: Blanks for all ASCII characters that belong to no word, which cuts ASCII texts much faster than an expression.
BLANKS = {k: " " for k in range(128) if not WORD.match(chr(k))}


def lower_words(text: str) -> list[str]:
    text = text.lower()
    return text.translate(BLANKS).split() if text.isascii() else WORD.findall(text)


def sentence_spans(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Start and end of each sentence of the line from ``start`` to ``end``."""
    for stop in SENTENCE_END.finditer(text, start, end):
        if stop.end() > start + 1:  # a single sign at the start of a line ends nothing
            yield start, stop.end()
            start = stop.end()
    yield start, end


def line_units(text: str, least_words: int) -> Iterator[tuple[int, int, str]]:
    """Start, end and normalised text of each line that isn't blank, and of the longer sentences inside it."""
    for line in LINE.finditer(text):
        sentences = [(start, end, lower_words(text[start:end])) for start, end in sentence_spans(text, *line.span())]
        words = [word for _, _, own in sentences for word in own]
        # a line of signs only, such as a rule, is compared by its signs
        if plain := " ".join(words) or "".join(line[0].split()):
            yield line.start(), line.end(), plain
        for start, end, own in sentences:
            if least_words <= len(own) < len(words):
                yield start, end, " ".join(own)


def units(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """All lines of the texts, and the sentences of ``least_words`` words or more inside them.

    Columns: doc_id, text_key (a hash of the text, which tells rows with the same doc_id apart),
    start, length, digest. Places count in characters. The digest is of the lower-cased words, so
    that neither case nor punctuation nor spacing matters. Lines count whatever their length, blank
    ones excepted. A sentence never reaches over a line's end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, starts, lengths, digests = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                for start, end, plain in line_units(text.as_py() or "", least_words):
                    at.append(row)
                    starts.append(start)
                    lengths.append(end - start)
                    digests.append(hashlib.blake2b(plain.encode(), digest_size=12).digest())
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts, pa.int32()), pa.array(lengths, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "text_key", "start", "length", "digest"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(cut, "doc_id long, text_key long, start int, length int, digest binary")


def repeated_units(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """A row for each line or sentence that an earlier place has: doc_id, text_key, start, length, first_doc_id, first_start.

    Places are ranked by doc_id, then by start; a null doc_id comes first. The earliest place of each
    unit isn't listed. Sentences of a listed line can be listed too. Frequent units are summed up
    within each task before they are brought together. Rows that share a doc_id and text give the
    same places, which are listed once.
    """
    found = stored(units(docs, least_words), "sentences")
    place = F.struct("doc_id", "text_key", "start")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # read from files, both sides of the join can be split where one line is very common
    later = found.join(stored(first, "first-places"), "digest").filter(~place.eqNullSafe(F.col("first")))
    return later.select(
        "doc_id", "text_key", "start", "length", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")
    ).distinct()


def cut_out(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the places that ``repeated`` lists, as ``repeated_units`` returns them; all rows and columns stay.

    A line that is listed goes as a whole, but its line break stays. Adds removed, which replaces a
    column of that name: an array of the places taken out (start, length, first_doc_id,
    first_start), in order, empty if there are none.
    """
    kind = "struct<start: int, length: int, first_doc_id: bigint, first_start: int>"

    @F.arrow_udf(f"text string, removed array<{kind}>")
    def without(texts: pa.Array, places: pa.Array) -> pa.Array:
        left, removed = [], []
        for text, own in zip(texts.to_pylist(), places.to_pylist(), strict=True):
            end, parts, gone = 0, [], []
            for place in sorted(own or [], key=lambda x: (x["start"], -x["length"])):
                if place["start"] >= end:
                    parts.append(text[end : place["start"]])
                    end = place["start"] + place["length"]
                    gone.append(place)
            left.append("".join([*parts, text[end:]]) if gone else text)
            removed.append(gone)
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, places.type)], ["text", "removed"])

    by_doc = repeated.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "length", "first_doc_id", "first_start")).alias("places"))
    by_doc = by_doc.select(F.struct("doc_id", "text_key", "places").alias("_repeated"))
    same = docs["doc_id"].eqNullSafe(F.col("_repeated.doc_id")) & (F.xxhash64(docs["text"]) == F.col("_repeated.text_key"))
    kept = [c for c in docs.columns if c != "removed"]
    joined = docs.join(by_doc, same, "left").select(
        *(docs[c] for c in kept if c != "text"), without(docs["text"], F.col("_repeated.places")).alias("_left")
    )
    return joined.select(*(c if c != "text" else F.col("_left.text") for c in kept), F.col("_left.removed"))
