"""Repair of the turn structure of conversations by a parallel Viterbi search.

The rows of all conversations are sorted and dealt to tasks by conversation and turn, so a long conversation
lies in several chunks, which are searched at the same time:

1. Each chunk runs backwards from a guessed cost vector: that of a conversation that ends with the chunk.
2. The vectors found at the chunks' starts are handed to the chunks before them. A chunk whose guess was wrong
   runs again from the right one, only until its vectors differ from those of the last run by a constant;
   before that point nothing changes. These passes end when no chunk gets another vector.
3. With the costs behind every row known, the edits are traced forwards, each chunk from every state that it
   could start in, and then from the one in which the chunk before it ends.

Only one row for each chunk comes to the driver. Texts stand aside, as digests, until the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from . import turn_edits as te

_WHITE = " \t\n\x0b\x0c\r"
#: The order of the rows of a conversation: by turn, nulls first, then by role and text.
PLACE = ["conv_id", "numbered", "turn", "role", "content"]


def row_kind(role: Column, text: Column) -> Column:
    """The kind of a row, as ``turn_edits`` numbers them."""
    last = F.right(F.rtrim(text, F.lit(_WHITE)), F.lit(1))
    initial = F.left(role, F.lit(1))
    kind = F.lit(0)
    for letter, number in te.INITIALS.items():
        kind = F.when(initial == letter, number).otherwise(kind)
    truncated = F.when(last.isin(".", "!", "?"), 0).otherwise(te.TRUNCATED)
    return F.when(last == "", te.BLANK).otherwise(kind + truncated)


def placed_rows(rows: DataFrame) -> DataFrame:
    """Rows with their place and text; a null role or text counts as one space."""
    plain = rows.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    content = F.md5(F.concat_ws(":", F.char_length("role"), "role", "text").cast("binary"))
    return plain.select("conv_id", F.col("turn").isNotNull().alias("numbered"), "turn", "role", content.alias("content"), "text")


def sorted_chunks(placed: DataFrame) -> DataFrame:
    """The different rows in order, a chunk in each partition: place, ``kind`` and number ``n`` of equal rows.

    The first row with its role and text in a conversation has a row with n = 0 before it. Equal rows are
    counted before they move, so no repeated row can fill a task.
    """
    different = placed.groupBy(*PLACE, row_kind(F.col("role"), F.col("text")).alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    first = different.where(F.col("kind") != te.BLANK).groupBy("conv_id", "role", "content", "kind").agg(
        F.min(F.struct("numbered", "turn")).alias("first")
    )
    marks = first.select("conv_id", "first.numbered", "first.turn", "role", "content", "kind", F.lit(0).cast("long").alias("n"))
    chunks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = different.unionByName(marks).repartitionByRange(chunks, *PLACE).sortWithinPartitions(*PLACE, "n")
    return checkpoint(ordered)


class Chunk:
    """The rows of one partition: those that may stay, each with the number of rows to delete behind it."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.batches = [batch for batch in batches if batch.num_rows]
        self.conversations, self.kinds, self.numbers = (
            [x for batch in self.batches for x in batch.column(name).to_pylist()] for name in ("conv_id", "kind", "n")
        )
        marked = [False] + [n == 0 for n in self.numbers[:-1]]
        # a repeated row must go like a blank one
        self.steps = [k if first else te.BLANK for k, first in zip(self.kinds, marked)]
        self.rows = [i for i, n in enumerate(self.numbers) if n]

    def starts(self, place: int) -> bool:
        """Whether a row, not the first, begins another conversation."""
        return self.conversations[self.rows[place - 1]] != self.conversations[self.rows[place]]

    def vectors(self, end: te.Vector) -> list[te.Vector]:
        """The cost vector before the first row and behind each row, if ``end`` is that behind the last."""
        out = [end] * (len(self.rows) + 1)
        for place in range(len(self.rows) - 1, -1, -1):
            vector = te.before(out[place + 1], self.steps[self.rows[place]])
            out[place] = te.END if place and self.starts(place) else vector
        return out

    def corrected(self, guess: te.Vector, end: te.Vector, found: te.Vector) -> te.Vector:
        """The vector before the first row of a chunk of one conversation, when ``found`` came from a wrong guess."""
        for row in reversed(self.rows):
            guess, end = te.before(guess, self.steps[row]), te.before(end, self.steps[row])
            if guess == end:
                return found
        return end

    def edits(self, vectors: list[te.Vector], state: int, ends: bool) -> tuple[list[str], int]:
        """The edits of each row, from a state at the start, and the state at the end; ``ends``: no more rows follow."""
        out = []
        for place, row in enumerate(self.rows):
            if place and self.starts(place):
                out[-1] += te.last_edits(state)
                state = te.START
            letters, state = te.least_edits(vectors[place + 1], self.steps[row], state)
            out.append(letters + "D" * (self.numbers[row] - 1))
        if ends and out:
            out[-1] += te.last_edits(state)
        return out, state


def over_chunks(chunks: DataFrame, numbers: list[int] | None, schema: str, each: Callable[[int, Chunk], list[dict]]) -> DataFrame:
    """Rows that ``each`` gives for every chunk that has rows, or for those with the given numbers."""
    own = chunks if numbers is None else chunks.where(F.spark_partition_id().isin(numbers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = Chunk(batches)
        if chunk.rows:
            yield pa.RecordBatch.from_pylist(each(TaskContext.get().partitionId(), chunk))

    return own.select("conv_id", "kind", "n").mapInArrow(run, schema)


def chunk_contexts(chunks: DataFrame) -> dict[int, tuple[te.Vector, int, bool]]:
    """For each chunk the cost vector behind it, the state that it starts in, and whether its last conversation ends.

    Chunks of one conversation are corrected until all vectors agree.
    """

    def guessed(number: int, chunk: Chunk) -> list[dict]:
        ids = chunk.conversations
        return [{
            "chunk": number, "first": ids[0], "last": ids[-1], "found": list(chunk.vectors(te.END)[0]),
            "whole": not any(chunk.starts(i) for i in range(1, len(chunk.rows))),
            "passes": all(chunk.steps[row] == te.BLANK for row in chunk.rows),
        }]

    schema = "chunk long, first long, last long, found array<long>, whole boolean, passes boolean"
    edges = sorted(over_chunks(chunks, None, schema, guessed).collect(), key=lambda r: r["chunk"])
    goes_on = {e["chunk"]: e["last"] == f["first"] for e, f in zip(edges, edges[1:])}
    found = {e["chunk"]: tuple(e["found"]) for e in edges}
    ends = {e["chunk"]: te.END for e in edges}
    while True:
        wrong = {}
        for e, after in reversed(list(zip(edges, [*edges[1:], None]))):
            number = e["chunk"]
            end = found[after["chunk"]] if goes_on.get(number) else te.END
            if e["whole"] and e["passes"]:  # rows that must all go add a constant
                found[number] = end
            elif e["whole"] and end != ends[number]:
                wrong[number] = (ends[number], end, found[number])
            ends[number] = end
        if not wrong:
            break

        def corrected(number: int, chunk: Chunk, wrong: dict = wrong) -> list[dict]:
            return [{"chunk": number, "found": list(chunk.corrected(*wrong[number]))}]

        for r in over_chunks(chunks, list(wrong), "chunk long, found array<long>", corrected).collect():
            found[r["chunk"]] = tuple(r["found"])

    def states(number: int, chunk: Chunk) -> list[dict]:
        vectors = chunk.vectors(ends[number])
        return [{"chunk": number, "states": [chunk.edits(vectors, state, False)[1] for state in range(4)]}]

    open_chunks = [number for number, on in goes_on.items() if on]
    last = {}
    if open_chunks:
        last = {r["chunk"]: r["states"] for r in over_chunks(chunks, open_chunks, "chunk long, states array<long>", states).collect()}
    out, state = {}, te.START
    for e in edges:
        number = e["chunk"]
        out[number] = (ends[number], state, not goes_on.get(number, False))
        state = last[number][state] if goes_on.get(number) else te.START
    return out


def repair_edits(placed: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, for each different row in order: its place, ``kind``, ``n`` and ``edits``.

    ``edits`` holds the initials of insertions (I) before the row, of keeping (K), reroling (R) or deleting (D)
    it and its repetitions, and of insertions behind the last row. ``step`` is the kind of the first of its ``n``
    rows, blank too where the role and text occurred before. Of the cheapest ways that whose initials are first in ASCII order is taken.
    """
    chunks = sorted_chunks(placed)
    contexts = chunk_contexts(chunks)

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = Chunk(batches)
        if not chunk.rows:
            return
        end, state, ends = contexts[TaskContext.get().partitionId()]
        edits, _ = chunk.edits(chunk.vectors(end), state, ends)
        table = pa.Table.from_batches(chunk.batches).take(pa.array(chunk.rows))
        kinds = pa.array([chunk.steps[row] for row in chunk.rows], pa.int32())
        yield from table.append_column("step", kinds).append_column("edits", pa.array(edits, pa.string())).to_batches()

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in chunks.schema])
    return chunks.mapInArrow(traced, f"{schema}, step int, edits string")


class Summary:
    """What is told about one conversation, taken in row by row; it holds no texts."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.gaps = self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.turn = self.initial = None
        self.state, self.digest, self.joint = te.START, hashlib.sha256(), ""
        self.waiting: tuple[str, int] | None = None  # role of a row whose text comes next, and insertions behind it

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{self.joint}{role}:{text}".encode())
        self.joint = "\n"

    def insert(self, number: int) -> None:
        for _ in range(number):
            self.state = te.NEXT[self.state]
            self.write(te.ROLES[self.state], "")

    def add_row(self, turn: int | None, role: str, kind: int, step: int, n: int, edits: str) -> None:
        """Take in ``n`` equal rows with their edits; the text of one that stays comes next."""
        if turn is not None:
            if self.turn is not None:
                self.gaps += max(0, turn - self.turn - 1)
            self.turn = turn
        if kind == te.BLANK:
            self.blank += n
        else:
            self.duplicate += n - (step != te.BLANK)
            self.truncated += te.TRUNCATED <= step < te.BLANK
        initial = role[:1]
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.illegal += n - 1
        self.initial = initial
        self.audit.append(edits)
        self.cost += te.INSERT_COST * edits.count("I") + te.DELETE_COST * edits.count("D") + te.REROLE_COST * edits.count("R")
        letter = "K" if "K" in edits else "R" if "R" in edits else None
        if letter is None:
            self.insert(edits.count("I"))
            return
        first, behind = edits.split(letter)
        self.insert(first.count("I"))
        self.cost += te.TRUNCATED_COST if step >= te.TRUNCATED else 0
        self.state = te.kept_state(self.state, step) if letter == "K" else te.NEXT[self.state]
        self.waiting = (role if letter == "K" else te.ROLES[self.state], behind.count("I"))

    def add_text(self, text: str) -> None:
        """Take in the text of the rows before; repeated ones come again and are left out."""
        if self.waiting:
            role, behind = self.waiting
            self.write(role, text)
            self.insert(behind)
            self.waiting = None

    def row(self) -> dict:
        out = {c: getattr(self, c) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
        return out | {"audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_summaries(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text of every conversation.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; each ``conv_id`` of ``conversations`` gets a row, one
    without rows with zeros, no edits and the digest of an empty text. Rows of one turn come by role, then in an
    order that follows from their text. A null role or text counts as one space; null turns come first and leave
    no gap; other columns are ignored; empty tables give no rows.

    A row is ``blank`` without a visible character, else ``duplicate`` if its role and text came before in the
    conversation, else ``truncated`` if it doesn't end in a full stop, question or exclamation mark. ``gaps`` counts
    missing turn numbers and ``illegal`` neighbours whose roles don't follow each other. ``audit`` is the initials
    of all edits and ``cost`` their price. ``repaired_sha256`` is the digest of the repaired ``role:text`` lines; as a
    digest goes from the first character to the last, the texts of one conversation stream through one task.
    """
    placed = placed_rows(rows)
    edits = repair_edits(placed).where(F.col("n") > 0).select(*PLACE, "kind", "step", "n", "edits")
    texts = placed.where(F.rtrim("text", F.lit(_WHITE)) != "")
    stream = edits.unionByName(texts, allowMissingColumns=True)
    stream = stream.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    stream = stream.repartition(F.xxhash64("conv_id")).sortWithinPartitions(*PLACE, F.col("edits").asc_nulls_last())
    columns = ["conv_id", "turn", "role", "kind", "step", "n", "edits", "text"]
    fields = [("conv_id", pa.int64())] + [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = pa.schema([*fields, ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, turn, role, kind, step, n, letters, text in zip(*[c.to_pylist() for c in batch.columns]):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = Summary(conv_id)
                if letters is not None:
                    current.add_row(turn, role, kind, step, n, letters)
                elif text is not None:
                    current.add_text(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    types = ", ".join([f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema])
    return stream.select(*columns).mapInArrow(summarise, types)
