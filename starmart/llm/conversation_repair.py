"""Repair of damaged conversations at the lowest cost.

A sound conversation is empty or has an optional system turn and then pairs of user and
assistant turns.  Turns can be kept, given another role, deleted or inserted, each at a
cost.  What an edit costs depends only on the turn's role and fault, so a conversation
is a string of turn symbols, and equal strings have the same repair.

The strings of a batch of conversations are compressed with Re-Pair: the commonest pair
of neighbouring symbols becomes a rule until no pair occurs twice.  Each rule gets one
matrix that holds, for any two states of the role pattern, the cheapest edits that lead
from one to the other over the turns it stands for.  Matrices are multiplied from the
bottom up (sums for costs, minimum to choose), once for all conversations that share a
rule.  The edits are kept as ropes, which share the text of their parts.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import run_dir

# Turn symbols: role initial (others as "o"), in upper case if cut short; "x" must go.
BLANK_TEXT = "^[\\x20\\x09-\\x0D]*$"
CLOSED_TEXT = "[.!?][\\x20\\x09-\\x0D]*$"
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1

# States of the role pattern: nothing yet, after system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": [(START, SYSTEM)], "a": [(USER, ASSISTANT)],
         "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)]}

_LEAF = 64
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Rope:
    """A text made of two others, with a hash to compare long ones by halves."""

    __slots__ = ("size", "hash", "text", "left", "right")

    def __init__(self, text: str | None, left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if text is None:
            self.size = left.size + right.size
            self.hash = (left.hash * pow(_BASE, right.size, _PRIME) + right.hash) % _PRIME
        else:
            self.size, self.hash = len(text), 0
            for letter in text:
                self.hash = (self.hash * _BASE + ord(letter)) % _PRIME

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        if self.size + other.size <= _LEAF:
            return Rope(self.text + other.text)
        return Rope(None, self, other)

    def start_hash(self, size: int) -> int:
        """Hash of the first ``size`` letters."""
        rope, value = self, 0
        while rope.text is None and size < rope.size:
            if size <= rope.left.size:
                rope = rope.left
            else:
                value = (value * pow(_BASE, rope.left.size, _PRIME) + rope.left.hash) % _PRIME
                rope, size = rope.right, size - rope.left.size
        part = rope if size >= rope.size else Rope(rope.text[:size])
        return (value * pow(_BASE, part.size, _PRIME) + part.hash) % _PRIME

    def letter(self, at: int) -> str:
        rope = self
        while rope.text is None:
            rope, at = (rope.left, at) if at < rope.left.size else (rope.right, at - rope.left.size)
        return rope.text[at]

    def __lt__(self, other: Rope) -> bool:
        if self.text is not None and other.text is not None:
            return self.text < other.text
        low, high = 0, min(self.size, other.size)
        while low < high:   # the longest common start
            middle = (low + high + 1) // 2
            if self.start_hash(middle) == other.start_hash(middle):
                low = middle
            else:
                high = middle - 1
        if low == min(self.size, other.size):
            return self.size < other.size
        return self.letter(low) < other.letter(low)

    def __str__(self) -> str:
        parts, waiting = [], [self]
        while waiting:
            rope = waiting.pop()
            if rope.text is None:
                waiting += [rope.right, rope.left]
            else:
                parts.append(rope.text)
        return "".join(parts)


# Cheapest edits from one state (key, first) to another (second).
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _offer(matrix: Matrix, key: tuple[int, int], cost: int, edits: Rope) -> None:
    known = matrix.get(key)
    if known is None or cost < known[0] or cost == known[0] and edits < known[1]:
        matrix[key] = cost, edits


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest edits over the turns of ``first`` and then those of ``second``."""
    result: Matrix = {}
    for (start, middle), (cost, edits) in first.items():
        for end in range(4):
            if (middle, end) in second:
                more, others = second[middle, end]
                known = result.get((start, end))
                if known is None or cost + more <= known[0]:
                    _offer(result, (start, end), cost + more, edits + others)
    return result


def _insertions() -> Matrix:
    matrix: Matrix = {(state, state): (0, Rope("")) for state in range(4)}
    step: Matrix = {move: (INSERT, Rope("I")) for role in "ua" for move in STEPS[role]}
    reached = matrix
    for _ in range(3):
        reached = product(reached, step)
        for key, (cost, edits) in reached.items():
            _offer(matrix, key, cost, edits)
    return matrix


INSERTIONS = _insertions()


def turn_matrix(symbol: str) -> Matrix:
    """Edits of one turn, with any insertions before it."""
    matrix: Matrix = {}
    for state in range(4):
        _offer(matrix, (state, state), DELETE, Rope("D"))
    if symbol != "x":
        extra = CUT_SHORT * symbol.isupper()
        for move in STEPS.get(symbol.lower(), []):
            _offer(matrix, move, extra, Rope("K"))
        for role in "ua":
            for move in STEPS[role]:
                _offer(matrix, move, REROLE + extra, Rope("R"))
    return product(INSERTIONS, matrix)


@dataclass
class Grammar:
    rules: list[tuple[int, int]]   # what each symbol after the first ``letters`` stands for
    letters: list[str]
    strings: list[list[int]]


def re_pair(texts: list[str]) -> Grammar:
    """Replace the commonest pair of symbols by a new one until no pair comes twice."""
    letters = sorted(set("".join(texts)))
    code = {letter: number for number, letter in enumerate(letters)}
    symbols: list[int] = []
    for text in texts:
        symbols += [code[letter] for letter in text] + [-1]
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)

    def pair(at: int) -> tuple[int, int] | None:
        if at < 0 or after[at] >= len(symbols) or symbols[at] < 0 or symbols[after[at]] < 0:
            return None
        return symbols[at], symbols[after[at]]

    for at in range(len(symbols)):
        if found := pair(at):
            places[found].add(at)
    heap = [(-len(at), found) for found, at in places.items()]
    heapq.heapify(heap)
    rules: list[tuple[int, int]] = []
    while heap:
        count, best = heapq.heappop(heap)
        if len(places[best]) != -count:
            if len(places[best]) > 1:
                heapq.heappush(heap, (-len(places[best]), best))
            continue
        if count > -2:
            break
        number, changed = len(letters) + len(rules), set()
        rules.append(best)
        for at in sorted(places.pop(best)):
            if pair(at) != best:   # an overlapping pair took one of its symbols
                continue
            second = after[at]
            for near in (before[at], second):
                if (old := pair(near)) and old != best:
                    places[old].discard(near)
            symbols[at], symbols[second] = number, -2
            after[at] = after[second]
            if after[at] < len(symbols):
                before[after[at]] = at
            for near in (before[at], at):
                if new := pair(near):
                    places[new].add(near)
                    changed.add(new)
        for new in changed:
            heapq.heappush(heap, (-len(places[new]), new))
    strings, current = [], []
    at = 0
    while at < len(symbols):
        if symbols[at] == -1:
            strings.append(current)
            current = []
        else:
            current.append(symbols[at])
        at = after[at]
    return Grammar(rules, letters, strings)


def cheapest_repairs(texts: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each string of turn symbols; the least edits in ASCII order on a tie."""
    grammar = re_pair(texts)
    matrices = [turn_matrix(letter) for letter in grammar.letters]
    for first, second in grammar.rules:
        matrices.append(product(matrices[first], matrices[second]))
    repairs = []
    for string in grammar.strings:
        reached: Matrix = {(START, START): (0, Rope(""))}
        for symbol in string:
            reached = product(reached, matrices[symbol])
        last = product(reached, INSERTIONS)
        best: Matrix = {}
        for state in (START, ASSISTANT):
            if (START, state) in last:
                _offer(best, (0, 0), *last[START, state])
        repairs.append((best[0, 0][0], str(best[0, 0][1])))
    return repairs


def repaired_turns(symbols: str, edits: str) -> list[tuple[int | None, str | None]]:
    """Place (from 1; None if inserted) and new role (None if kept) of each repaired turn."""
    turns, at, state = [], 0, START
    for edit in edits:
        at += edit != "I"
        if edit == "D":
            continue
        if edit == "K":
            role, state = None, {"s": SYSTEM, "u": USER, "a": ASSISTANT}[symbols[at - 1].lower()]
        else:
            role, state = ("assistant", ASSISTANT) if state == USER else ("user", USER)
        turns.append((at if edit != "I" else None, role))
    return turns


def _repair(symbols: pd.Series) -> pd.DataFrame:
    """Repairs of a batch of conversations, which share one grammar."""
    texts = list(dict.fromkeys(symbols))
    known = {}
    for text, (cost, edits) in zip(texts, cheapest_repairs(texts)):
        turns = repaired_turns(text, edits)
        known[text] = cost, edits, [place for place, _ in turns], [role for _, role in turns]
    return pd.DataFrame([known[text] for text in symbols],
                        columns=["cost", "audit", "places", "roles"])


def find_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its place in its conversation and its first fault.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.  Turns are
    ordered by ``turn`` (null first), then role and text.  A missing role or text is one
    space, and turns without a ``conv_id`` make up one conversation.  ``fault`` is ``blank``
    (no text), ``duplicate`` (role and text came earlier), ``truncated`` (no closing mark) or
    null; ``illegal`` tells whether the role can't follow the one before it, and
    ``new_turn`` whether the turn number is the first of its kind.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(ordered)
    fault = F.when(F.col("text").rlike(BLANK_TEXT), "blank").when(
        F.row_number().over(alike) > 1, "duplicate").when(
        ~F.col("text").rlike(CLOSED_TEXT), "truncated")
    return rows.select(
        "*", F.row_number().over(ordered).alias("place"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered)))
        .alias("new_turn")).withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``turns``, and the turns of its cheapest repair.

    See ``find_faults`` for what is read and how turns are ordered.  A turn can be kept,
    get the role user or assistant (2), or be deleted (3), which blank and duplicate
    turns must be; an empty user or assistant turn can be inserted anywhere (2); a truncated
    turn that stays costs 1.  What is left has an optional system turn and pairs of user
    and assistant, or nothing.  Roles count by their initial.

    The report has ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (pairs of roles), ``cost`` and
    ``audit``, the initials of the edits in order, the least in ASCII order on a tie.  The
    repaired turns have ``conv_id``, ``place``, ``role`` and ``text``.  Both are stored.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "conversations")
    find_faults(turns).write.parquet(f"{folder}/faults")
    faults = spark.read.parquet(f"{folder}/faults")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(
        F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    numbers = F.col("turn").cast("bigint")
    strings = faults.groupBy("conv_id").agg(
        F.coalesce(F.max(numbers) - F.min(numbers) + 1 - F.count_if("new_turn"), F.lit(0))
        .alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name)
          for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol")))).alias("symbols"))
    repair = F.pandas_udf(_repair, "cost bigint, audit string, places array<int>, "
                                   "roles array<string>")
    strings.withColumn("repair", repair(F.array_join("symbols.symbol", ""))).drop(
        "symbols").write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    kept = faults.select(F.col("conv_id").alias("of"), F.col("place").alias("source"),
                         F.col("role").alias("old_role"), "text")
    edited = report.select("conv_id", F.posexplode(F.arrays_zip("repair.places", "repair.roles"))
                           .alias("place", "turn"))
    repaired = edited.join(kept, F.col("conv_id").eqNullSafe(F.col("of"))
                           & (F.col("turn.places") == F.col("source")), "left").select(
        "conv_id", (F.col("place") + 1).alias("place"),
        F.coalesce("turn.roles", "old_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal",
                         "repair.cost", "repair.audit"), repaired
