"""Repair of conversation structure with the fewest changes, by a parallel Viterbi search.

A sound conversation is an optional system turn and then user and assistant turns in
alternation. A turn can be kept, given the other role or deleted, and an empty turn can
be inserted. The cheapest edits are a shortest path over the turns, with four states:
nothing yet, and after a system, user or assistant turn.

Turns are put in order over all tasks, so a long conversation is cut into pieces. The
costs behind a piece depend on the pieces after it. Each piece therefore starts from
speculative costs, and only pieces whose costs turn out to differ, by more than a
constant, are searched again. Those costs soon stop depending on what was assumed. The
edits are then traced from the first turn on, and of equally cheap ones the first in
alphabetical order of their letters is taken.

Edits are D (delete), I (insert), K (keep) and R (change the role).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_spark.llm.common import map_batches, stored

PIECE_TURNS = 4096
PIECE_CHARACTERS = 1 << 21
DELETE, INSERT, CHANGE = 3, 2, 2  # a kept or changed turn that is truncated costs one more

# States: 0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
FILLER = ("user", "user", "assistant", "user")  # the role that a changed or inserted turn takes in each state
FILLED = (2, 2, 3, 2)
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
KINDS = "sua?"
AT_END = (0, 2 * INSERT, INSERT, 0)
UNKNOWN = (0, 0, 0, 0)

PIECE_FIELDS = """part int, seq long, link long, whole boolean, roles array<string>, texts array<string>, codes binary,
    dead array<long>, blank long, duplicate long, truncated long, illegal long, first string, last string,
    low long, high long, turns long"""
REPORT_FIELDS = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    repaired_sha256 string"""


@lru_cache(1 << 16)
def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost of a turn and all that follow it, for each state before it; ``after`` has those behind it."""
    kind, cut = divmod(code, 2)
    kept = KEPT.get(KINDS[kind], (None,) * 4)
    best = []
    for state in range(4):
        options = [DELETE + after[state], CHANGE + cut + after[FILLED[state]]]
        if kept[state] is not None:
            options.append(cut + after[kept[state]])
        best.append(min(options))
    for _ in range(3):
        best = [min(cost, INSERT + best[FILLED[state]]) for state, cost in enumerate(best)]
    return tuple(best)


@lru_cache(1 << 16)
def relative_costs(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """``costs_before`` less their minimum, as costs that differ by a constant lead to the same edits."""
    costs = costs_before(code, after)
    return tuple(c - min(costs) for c in costs)


@lru_cache(1 << 16)
def edits(code: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first of the cheapest edits at a turn, insertions before it included, and the state behind it."""
    kind, cut = divmod(code, 2)
    costs, letters = costs_before(code, after), ""
    while True:
        kept = KEPT.get(KINDS[kind], (None,) * 4)[state]
        if costs[state] == DELETE + after[state]:
            return letters + "D", state
        if costs[state] == INSERT + costs[FILLED[state]]:
            letters, state = letters + "I", FILLED[state]
        elif kept is not None and costs[state] == cut + after[kept]:
            return letters + "K", kept
        else:
            return letters + "R", FILLED[state]


def costs_of_piece(codes: bytes, after: list[int]) -> list[int]:
    """Relative costs before the first turn of a piece."""
    costs = tuple(after)
    for code in reversed(codes):
        costs = relative_costs(code, costs)
    return list(costs)


def trace(codes: bytes, after: list[int], state: int) -> tuple[list[str], int]:
    """The edits at each turn of a piece that is entered in ``state``, and the state behind it."""
    behind = [tuple(after)]
    for code in reversed(codes[1:]):
        behind.append(relative_costs(code, behind[-1]))
    found = []
    for code, costs in zip(codes, reversed(behind)):
        letters, state = edits(code, costs, state)
        found.append(letters)
    return found, state


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Distinct (conv_id, turn, role, text) in order, with their ``copies`` and faults.

    Counting copies first keeps a turn that is repeated very often from being a large group. ``again``
    tells that an earlier turn has the same role and text. Each distinct turn is joined with at most one row.
    """
    text, role = F.coalesce("text", F.lit(" ")).alias("text"), F.coalesce("role", F.lit(" ")).alias("role")
    counted = stored(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
                     .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
                     .withColumn("digest", F.sha2("text", 256)), "counted-turns")
    place = F.struct(F.col("turn").isNotNull(), "turn")
    first = counted.groupBy("conv_id", "role", "digest").agg(F.min(place)["turn"].alias("turn"))
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("conv_id", "role", "digest", "turn")]
    ends_open = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return (counted.alias("c").join(first.alias("f"), same[0] & same[1] & same[2] & same[3], "left")
            .select("c.conv_id", "c.turn", "c.role", "text", "copies", F.col("f.digest").isNull().alias("again"),
                    (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), ends_open.alias("cut"))
            .repartitionByRange("conv_id", "turn", "role", "text")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


class Piece:
    """Consecutive turns of one conversation. Turns that must go are only counted, before the turn that follows them."""

    def __init__(self, conv_id, begins: bool):
        self.conv_id, self.begins, self.size = conv_id, begins, 0
        self.roles, self.texts, self.codes, self.dead = [], [], bytearray(), [0]
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.low = self.high = None

    def add(self, turn: int | None, role: str, text: str, copies: int, again: bool, blank: bool, cut: bool) -> None:
        initial = role[:1]
        if self.last is None:
            self.first = initial
        else:
            self.illegal += self.last + initial not in ("su", "ua", "au")
        self.illegal += copies - 1
        self.last = initial
        if turn is not None and turn != self.high:
            self.turns += 1
            self.low, self.high = turn if self.low is None else self.low, turn
        if blank:
            self.blank += copies
        else:
            self.duplicate += copies - (not again)
        if blank or again:
            self.dead[-1] += copies
            return
        self.truncated += cut
        self.roles.append(role)
        self.texts.append(text)
        self.codes.append(2 * ("sua".find(initial or "?") % 4) + cut)
        self.dead.append(copies - 1)
        self.size += len(text)

    def full(self) -> bool:
        return len(self.roles) >= PIECE_TURNS or self.size >= PIECE_CHARACTERS

    def row(self, part: int, seq: int, link: int | None, whole: bool) -> dict:
        return {"part": part, "seq": seq, "link": link, "whole": whole, "codes": bytes(self.codes),
                **{k: v for k, v in vars(self).items() if k not in ("begins", "size", "codes")}}


def pieces_of(turns: DataFrame) -> DataFrame:
    """One row for each piece of the ordered turns.

    ``whole`` pieces are surely all of their conversation. The others that keep turns are numbered by ``link`` in each task.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(PIECE_FIELDS).fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, link, piece, rows = TaskContext.get().partitionId(), 0, 0, None, []

        def close(ended: bool) -> None:
            nonlocal seq, link
            whole = ended and piece.begins
            linked = not whole and len(piece.roles) > 0
            rows.append(piece.row(part, seq, link if linked else None, whole))
            seq, link = seq + 1, link + linked

        for batch in batches:
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if piece is None:
                    piece = Piece(conv_id, False)  # the task before may have earlier turns
                elif piece.conv_id != conv_id:
                    close(True)
                    piece = Piece(conv_id, True)
                elif piece.full():
                    close(False)
                    piece = Piece(conv_id, False)
                piece.add(*turn)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows = []
        if piece:
            close(False)
            yield pa.RecordBatch.from_pylist(rows, arrow)

    arrow = _arrow_schema(schema)
    return map_batches(turns, cut, schema)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _relayed(links: DataFrame, name: str, toward: int, edge: Column, guess: Column,
             passed: Callable[[Column], Column]) -> DataFrame:
    """``links`` with ``name``: what the neighbour on one side passes on, or ``edge`` if the conversation has none there.

    Each link assumes ``guess`` at first and works out what it passes on itself. Links that were told
    something else do so again, until every assumption holds.
    """
    def told(of: str) -> DataFrame:
        other = links.select((F.col("place") - toward).alias("place"), F.col("conv_id").alias("from"),
                             F.col(of).alias("told"))
        return links.join(other, "place", "left").withColumn("told", F.when(
            F.col("from").eqNullSafe(F.col("conv_id")), F.col("told"))).drop("from")

    alone = F.col("told").isNull()
    links = stored(told("place").withColumn(name, F.when(alone, edge).otherwise(guess)).withColumn(f"{name}_edge", alone)
                   .drop("told").withColumn("passed", passed(F.col(name))), "guessed-links")
    while True:
        checked = told("passed")
        wrong = F.coalesce(F.col("told") != F.col(name), F.lit(False))
        if checked.filter(wrong).isEmpty():
            return links.drop("passed")
        again = checked.filter(wrong).withColumn(name, F.col("told")).withColumn("passed", passed(F.col(name)))
        links = stored(checked.filter(~wrong).unionByName(again).drop("told"), "corrected-links")


def linked(pieces: DataFrame) -> DataFrame:
    """(part, seq, after, entry, ends) of pieces that share their conversation.

    ``after`` has the costs behind a piece, ``entry`` the state before it, and ``ends`` tells the last one.
    """
    links = pieces.filter("link IS NOT NULL").select("conv_id", "part", "seq", "link", "codes")
    counts = sorted(map(tuple, links.groupBy("part").agg(F.max("link") + 1).collect()))  # one row for each task
    starts, total = [], 0
    for part, count in counts:
        starts.append((part, total))
        total += count
    spark = pieces.sparkSession
    # The number of tasks bounds this table.
    offsets = F.broadcast(spark.createDataFrame(starts, "part int, start long"))
    links = links.join(offsets, "part").withColumn("place", F.col("start") + F.col("link")).drop("start", "link")

    before = F.udf(lambda codes, after: costs_of_piece(codes, after), "array<int>")
    leave = F.udf(lambda codes, after, state: trace(codes, after, state)[1], "int")
    vector = lambda costs: F.array(*map(F.lit, costs))
    links = _relayed(links, "after", 1, vector(AT_END), vector(UNKNOWN), lambda after: before("codes", after))
    links = _relayed(links, "entry", -1, F.lit(0), F.lit(3), lambda entry: leave("codes", "after", entry))
    return links.select("part", "seq", "after", "entry", F.col("after_edge").alias("ends"))


def repaired_pieces(turns: DataFrame) -> DataFrame:
    """The pieces of all conversations with their edits: ``letters`` at each kept or deleted turn and ``added`` at the end,
    the ``repaired`` turns and the ``cost``."""
    pieces = stored(pieces_of(ordered_turns(turns)), "conversation-pieces")
    found = linked(pieces)
    schema = StructType([
        pieces.schema["conv_id"],
        *[pieces.schema[c] for c in ("part", "seq", "whole", "blank", "duplicate", "truncated", "illegal", "first", "last",
                                     "low", "high", "turns")],
        *StructType.fromDDL("letters string, added string, cost long, repaired array<struct<role string, text string>>")])
    arrow = _arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_repaired(row) for row in batch.to_pylist()], arrow)

    # A piece is bounded by its number of turns and characters, and few are held at a time.
    return map_batches(pieces.join(found, ["part", "seq"], "left"), repair, schema, rows=64)


def _repaired(row: dict) -> dict:
    """The row of a piece with its edits; one without neighbours starts with nothing and has nothing behind it."""
    alone = row["after"] is None
    after, state = (AT_END, 0) if alone else (tuple(row["after"]), row["entry"])
    found, end = trace(row["codes"], after, state)
    letters, turns, cost = ["D" * row["dead"][0]], [], DELETE * sum(row["dead"])
    for edit, role, text, code, dead in zip(found, row["roles"], row["texts"], row["codes"], row["dead"][1:]):
        for letter in edit:
            if letter == "D":
                cost += DELETE
            elif letter == "K":
                turns.append({"role": role, "text": text})
                state, cost = KEPT[role[0]][state], cost + code % 2
            else:
                turns.append({"role": FILLER[state], "text": "" if letter == "I" else text})
                state, cost = FILLED[state], cost + (INSERT if letter == "I" else CHANGE + code % 2)
        letters += [edit, "D" * dead]
    added = ""
    while (alone or row["ends"]) and state in (1, 2):
        turns.append({"role": FILLER[state], "text": ""})
        state, cost, added = FILLED[state], cost + INSERT, added + "I"
    return {**row, "letters": "".join(letters), "added": added, "cost": cost, "repaired": turns}


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after repair: conv_id, place (ascending within a conversation), role, text."""
    found = repaired_pieces(turns).select("conv_id", "part", "seq", F.posexplode("repaired").alias("at", "turn"))
    return found.select("conv_id", F.struct("part", "seq", "at").alias("place"), "turn.role", "turn.text")


def _summed(pieces: DataFrame) -> DataFrame:
    """One report row for each run of pieces of one conversation, which are in order. Only one piece is held at a time."""
    schema = StructType([pieces.schema["conv_id"], *StructType.fromDDL(REPORT_FIELDS)])
    arrow, counts = _arrow_schema(schema), ("blank", "duplicate", "truncated", "illegal", "cost")

    def report(total: dict) -> dict:
        gaps = 0 if total["low"] is None else total["high"] - total["low"] + 1 - total["turns"]
        return {**total, "gaps": gaps, "audit": "".join(total["audit"]) + total["added"],
                "repaired_sha256": total["digest"].hexdigest()}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if total is None or total["conv_id"] != row["conv_id"]:
                    if total:
                        done.append(report(total))
                    total = {"conv_id": row["conv_id"], **dict.fromkeys(counts, 0), "turns": 0, "low": None, "high": None,
                             "last": None, "audit": [], "added": "", "digest": hashlib.sha256(), "started": False}
                for name in counts:
                    total[name] += row[name]
                if total["last"] is not None:
                    total["illegal"] += total["last"] + row["first"] not in ("su", "ua", "au")
                total["last"] = row["last"]
                if row["low"] is not None:
                    total["turns"] += row["turns"] - (row["low"] == total["high"])
                    total["low"] = row["low"] if total["low"] is None else total["low"]
                    total["high"] = row["high"]
                total["audit"].append(row["letters"])
                total["added"] += row["added"]
                for turn in row["repaired"]:
                    line = f"{turn['role']}:{turn['text']}"
                    total["digest"].update(("\n" + line if total["started"] else line).encode())
                    total["started"] = True
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
        if total:
            yield pa.RecordBatch.from_pylist([report(total)], arrow)

    return map_batches(pieces, add_up, schema, rows=64)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken in the order of ``turn``, with NULL first, and equal ones by role and text. NULL as a role or
    text counts as one blank, and rows without a conv_id are one conversation. A turn is ``blank``, else a ``duplicate``
    of an earlier one with the same role and text, else ``truncated`` if it does not end like a sentence. Blank and
    duplicate turns are deleted. ``gaps`` counts the numbers that are missing between turns, ``illegal`` the neighbours
    whose roles cannot follow each other. ``audit`` has the letters of the edits in order, and ``repaired_sha256`` is the
    hash of the repaired ``role:text`` lines. Conversations that only ``conversations`` (conv_id) names have
    no faults and nothing to repair.
    """
    pieces = stored(repaired_pieces(turns), "repaired-pieces")
    shared = pieces.filter("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part", "seq")
    report = _summed(pieces.filter("whole")).unionByName(_summed(shared))
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *[F.coalesce(f.name, F.lit(nothing.get(f.name, 0))).alias(f.name)
                                                    for f in StructType.fromDDL(REPORT_FIELDS)]))
