"""SentencePiece ids of texts, and texts from ids, also for a text too long for one task.

Most texts are encoded by the SentencePiece library. A giant one is cut into chunks anywhere,
and the result is still what the library gives for the whole text.

The model merges pairs of pieces. A sequence of pieces is the encoding of its text exactly if
the model leaves every two neighbours apart when it encodes them alone. So the encoding is the
best path through all possible pieces, where a step weighs 0 if the two pieces stay apart and
minus infinity if not. For each chunk a matrix holds the best weight from every piece that may
cross its start to every piece that may cross its end. Such matrices are combined by adding
weights and taking maxima. That fixes the piece at each cut, after which every chunk
traces its own part of the path back, independent of the others.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import slices
from martflow.sources.storage import stored

GIANT = 100_000
CHUNK = 20_000
MODEL = "piece_bpe_32k.model"
SPACE = "▁"


class Lattice:
    """The possible pieces of a chunk. Positions count from the start of the chunk's own text
    `inner`; `before` and `after` are up to `longest` characters around it."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = {self.library.id_to_piece(i): i for i in range(self.library.get_piece_size()) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.apart = lru_cache(1 << 17)(self._apart)

    def _apart(self, a: str, b: str) -> bool:
        parts = list(a + b)
        while len(parts) > 1:
            scores = [self.scores.get(x + y, -np.inf) for x, y in zip(parts, parts[1:], strict=False)]
            best = int(np.argmax(scores))
            if scores[best] == -np.inf:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts == [a, b]

    def crossing(self, before: str, after: str) -> list[tuple[int, int]]:
        """(start, end) of the pieces that begin before a cut and end at or behind it."""
        if not before:
            return [(0, 0)]
        near = before[-self.longest :] + after[: self.longest]
        cut = min(len(before), self.longest)
        spans = ((s - cut, e - cut) for s in range(cut) for e in range(cut, min(len(near), s + self.longest) + 1))
        return [(s, e) for s, e in spans if e - s == 1 or near[s + cut : e + cut] in self.ids]

    def walked(self, before: str, inner: str, after: str, entries: list[tuple[int, int]]) -> dict[int, dict[str, tuple[int, int]]]:
        """By end position the pieces that a path from an entry can reach: a bit for each such
        entry, and the end of the piece before. Pieces that begin behind the chunk are left out."""
        text, shift = before + inner + after, len(before)
        reached: dict[int, dict[str, tuple[int, int]]] = {}
        for k, (s, e) in enumerate(entries):
            own = reached.setdefault(e, {})
            piece = text[s + shift : e + shift]
            own[piece] = (own.get(piece, (0, 0))[0] | 1 << k, s)
        last = len(inner) + (self.longest if after else 0)
        for end in range(1, min(last, len(inner) + len(after)) + 1):
            for start in range(max(0, end - self.longest), min(end, len(inner))):
                if start in reached and (end - start == 1 or text[start + shift : end + shift] in self.ids):
                    piece = text[start + shift : end + shift]
                    bits = 0
                    for other, (mask, _) in reached[start].items():
                        if not other or self.apart(other, piece):
                            bits |= mask
                    if bits:
                        own = reached.setdefault(end, {})
                        own[piece] = (own.get(piece, (0, 0))[0] | bits, start)
        return reached

    def matrix(self, before: str, inner: str, after: str) -> np.ndarray:
        """Weights from each piece across the chunk's start to each across its end."""
        entries, exits = self.crossing(before, inner + after), self.crossing(before + inner, after)
        reached, whole = self.walked(before, inner, after, entries), before + inner + after
        out = np.full((len(entries), len(exits)), -np.inf)
        for j, (s, e) in enumerate(exits):
            s, e = s + len(inner), e + len(inner)
            bits = reached.get(e, {}).get(whole[s + len(before) : e + len(before)], (0, 0))[0]
            out[[k for k in range(len(entries)) if bits >> k & 1], j] = 0
        return out

    def traced(self, before: str, inner: str, after: str, entry: int, leave: int) -> list[int]:
        """The ids of the pieces behind the entry's up to the one across the end."""
        first = self.crossing(before, inner + after)[entry]
        s, e = (x + len(inner) for x in self.crossing(before + inner, after)[leave])
        reached, text, shift, pieces = self.walked(before, inner, after, [first]), before + inner + after, len(before), []
        while (s, e) != first:
            pieces.append(text[s + shift : e + shift])
            e = s
            s = next(start for piece, (_, start) in reached[e].items() if not piece or self.apart(piece, pieces[-1]))
        return [i for p in reversed(pieces) for i in ([self.ids[p]] if p in self.ids else [self.library.piece_to_id(f"<0x{b:02X}>") for b in p.encode()])]


@lru_cache(1)
def lattice(model: bytes) -> Lattice:
    return Lattice(model)


def model_bytes(folder: str | None = None) -> bytes:
    """The tokenizer's file, read on the driver. folder: by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def _giants(texts: DataFrame, model: bytes, chunk: int, kind: str) -> DataFrame:
    reach = lattice(model).longest
    escaped = texts.select("id", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("text"))
    parts = escaped.select("id", "text", F.explode(F.expr(f"sequence(0, (length(text) - 1) div {chunk})")).alias("part")).select(
        "id",
        "part",
        F.expr(f"substring(text, greatest(1, part * {chunk} + 1 - {reach}), least({reach}, part * {chunk}))").alias("before"),
        F.expr(f"substring(text, part * {chunk} + 1, {chunk})").alias("inner"),
        F.expr(f"substring(text, (part + 1) * {chunk} + 1, {reach})").alias("after"),
    )
    parts = parts.repartition("id", "part")

    def weigh(batches):
        for batch in batches:
            found = [lattice(model).matrix(*(batch.column(c)[k].as_py() for c in ("before", "inner", "after"))) for k in range(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array([m.ravel().tolist() for m in found], pa.list_(pa.float64())), pa.array([m.shape[1] for m in found], pa.int32())],
                ["id", "part", "weights", "exits"],
            )
        lattice(model).apart.cache_clear()

    def choose(table: pa.Table) -> pa.Table:
        """The piece across each cut of one text, from its chunks' small matrices."""
        table = table.sort_by("part")
        steps = [np.array(w).reshape(-1, e) for w, e in zip(table.column("weights").to_pylist(), table.column("exits").to_pylist(), strict=True)]
        best = [np.zeros(1)]
        for step in steps:
            best.append((best[-1][:, None] + step).max(axis=0))
        at = [int(best[-1].argmax())]
        for weight, step in zip(best[-2::-1], steps[::-1], strict=True):
            at.append(int((weight + step[:, at[-1]]).argmax()))
        at = at[::-1]
        return pa.table({"id": table.column("id"), "part": table.column("part"), "entry": pa.array(at[:-1], pa.int32()), "leave": pa.array(at[1:], pa.int32())})

    def trace(batches):
        for batch in batches:
            rows = batch.select(["before", "inner", "after", "entry", "leave"]).to_pylist()
            ids = [lattice(model).traced(**r) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), pa.array(ids, pa.list_(pa.int32()))], ["id", "part", "ids"])
        lattice(model).apart.cache_clear()

    cuts = parts.mapInArrow(weigh, f"id {kind}, part long, weights array<double>, exits int").groupBy("id").applyInArrow(choose, f"id {kind}, part long, entry int, leave int")
    traced = parts.join(stored(cuts), ["id", "part"]).mapInArrow(trace, f"id {kind}, part long, ids array<int>")
    return traced.groupBy("id").agg(F.flatten(F.sort_array(F.collect_list(F.struct("part", "ids"))).ids).alias("ids"))


def encoded(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", giant: int = GIANT, chunk: int = CHUNK) -> DataFrame:
    """The id of every document and `ids`, as the SentencePiece library gives them for the text.

    Texts of more than `giant` characters are encoded in chunks by several tasks, and equal ones only once.
    Ids can be null or repeated. A null text has null ids.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    large = F.coalesce(F.length("text") > giant, F.lit(False))

    def whole(batches):
        for batch in slices(batches, "text"):
            rows = batch.column("text").to_pylist()
            ids = lattice(model).library.encode([t or "" for t in rows], num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([i if t is not None else None for i, t in zip(ids, rows, strict=True)], pa.list_(pa.int32()))], ["id", "ids"])

    giants = texts.where(large).withColumn("key", F.sha2("text", 256))
    once = _giants(giants.select(F.col("key").alias("id"), "text").dropDuplicates(["id"]), model, chunk, "string")
    in_chunks = giants.select("id", "key").join(once.withColumnRenamed("id", "key"), "key").select("id", "ids")
    return texts.where(~large).mapInArrow(whole, f"id {kind}, ids array<int>").union(in_chunks).withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """The rows with `text`, the text that their ids stand for; null for null ids."""

    def rows(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = part.column(ids_col).to_pylist()
                texts = lattice(model).library.decode([i or [] for i in ids], num_threads=1)
                out = pa.array([t if i is not None else None for t, i in zip(texts, ids, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, out], [*part.schema.names, "text"])

    return tokens.drop("text").mapInArrow(rows, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.drop("text").schema) + ", text string")


def with_checksum(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, their number, and a checksum of the text that they decode to.

    The ids are stored before they are decoded, so that a task needs one Python worker at a time
    and not two side by side, each with its own tokenizer.
    """
    found = decoded(stored(encoded(docs, model)), model)
    return found.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ids of all documents, decoded again to check them."""
    return with_checksum(spark.read.parquet(f"{base_dir}/documents.parquet"), model_bytes())
