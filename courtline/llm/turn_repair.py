"""Repair of conversation structure: the cheapest edits that make turns alternate.

A good conversation is empty, or has an optional system turn and then user and assistant turns in alternation.
Blank and repeated turns must go, and cut-off ones cost extra to keep. Finding the cheapest edits is a shortest
path through four states, one row after the other, from the last turn back.

A conversation may be too long for one task, so its rows are cut into chunks that are solved at the same time.
Each chunk but the last starts from a guess of the costs to its right. Then it starts again from what its
neighbour found, but only until the costs differ from the earlier ones by a constant: from there on the earlier
choices hold. Passes end once no chunk has new costs to its right. The costs put together say at every
turn which edits are on a cheapest path, and going forward along the alphabetically first gives the audit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.corpus import cut_lineage, text_of
from courtline.llm.positions import with_positions

#: Turns that one step of a task looks at.
CHUNK = 4096
#: Costs of the edits; keeping a turn is free, and a cut-off turn that stays adds its own cost.
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
WHITE = " \t\n\x0b\x0c\r"
#: A turn's code is its role (system, user, assistant, other) times four plus its fault.
ROLES, FAULTS = "sua", ("", "blank", "duplicate", "truncated")
FIRST_CODE = "A"
#: States: at the start, after a system, a user and an assistant turn. Per state, the roles that may follow and the
#: states they lead to.
START = 0
FOLLOW = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})
#: The role that a new or changed turn gets in a state.
GIVEN = (1, 1, 2, 1)
NAMES = ("system", "user", "assistant")
LEGAL = {(0, 1), (1, 2), (2, 1)}

Costs = bytes  # per state the cost of the rest, less the smallest of them


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs once turns may be put in first; two are enough to reach any state."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FOLLOW[state][GIVEN[state]]]) for state, cost in enumerate(costs)]
    return costs


#: Costs after the last turn: only the start and an assistant turn may end a conversation.
AT_END = bytes(_with_inserts([0, 99, 99, 0]))


@cache
def _choices(code: int, after: Costs) -> tuple[list[int], list[dict[str, tuple[int, int]]]]:
    """Costs before a turn, and per state the cost and next state of each edit of the turn."""
    role, fault = divmod(code, 4)
    edits = []
    for state in range(4):
        found = {"D": (DELETE + after[state], state)}
        if FAULTS[fault] not in ("blank", "duplicate"):
            extra = CUT_OFF if FAULTS[fault] == "truncated" else 0
            if role in FOLLOW[state]:
                found["K"] = (extra + after[FOLLOW[state][role]], FOLLOW[state][role])
            given = FOLLOW[state][GIVEN[state]]
            found["R"] = (extra + REROLE + after[given], given)
        edits.append(found)
    return _with_inserts([min(edit[0] for edit in found.values()) for found in edits]), edits


@cache
def _before(code: int, after: Costs) -> Costs:
    costs = _choices(code, after)[0]
    return bytes(cost - min(costs) for cost in costs)


@cache
def _edits(code: int, after: Costs, state: int) -> tuple[str, int, int]:
    """The first in the alphabet of the cheapest edits up to and with a turn, their cost, and the state after them."""
    costs, choices = _choices(code, after)
    done, total = "", costs[state]
    while True:
        options = {edit: target for edit, (cost, target) in choices[state].items() if cost == costs[state]}
        given = FOLLOW[state][GIVEN[state]]
        if INSERT + costs[given] == costs[state]:
            options["I"] = given
        edit = min(options)
        done, state = done + edit, options[edit]
        if edit != "I":
            return done, total - after[state], state


def _codes(text: str) -> list[int]:
    return [ord(char) - ord(FIRST_CODE) for char in text]


def solve(codes: str, right: Costs, known: bytes = b"") -> tuple[bytes, Costs]:
    """Costs after every turn of a chunk, four bytes each, and those before its first.

    ``known`` is an earlier solution with other costs to the right; it is taken over from where it agrees.
    """
    found, place, after = [], len(codes) - 1, right
    while place >= 0 and known[4 * place:4 * place + 4] != after:
        found.append(after)
        after = _before(ord(codes[place]) - ord(FIRST_CODE), after)
        place -= 1
    costs = known[:4 * place + 4] + b"".join(reversed(found))
    return costs, _before(_codes(codes[0])[0], costs[:4])


def trace(codes: str, costs: bytes, state: int, last: bool) -> tuple[str, int, int]:
    """The edits of a chunk that is entered in ``state``, their cost, and the state after them."""
    done, total = [], 0
    for place, code in enumerate(_codes(codes)):
        edits, cost, state = _edits(code, costs[4 * place:4 * place + 4], state)
        done.append(edits)
        total += cost
    while last and AT_END[state]:
        done.append("I")
        total += INSERT
        state = FOLLOW[state][GIVEN[state]]
    return "".join(done), total, state


def illegal_pairs(codes: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles = [code // 4 for code in _codes(codes)]
    return sum(pair not in LEGAL for pair in zip(roles, roles[1:], strict=False))


def edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The turns that remain, as (conversation, edit, role, text).

    ``rows`` are (conversation, audit, role, text); a row with an audit comes before the turns it is for.
    """
    name, audit, place, state = None, "", 0, START

    def inserted():
        nonlocal place, state
        while audit[place:place + 1] == "I":
            yield name, "I", NAMES[GIVEN[state]], ""
            place, state = place + 1, FOLLOW[state][GIVEN[state]]

    for row in rows:
        if row[1] is not None:
            yield from inserted()
            name, audit, place, state = row[0], row[1], 0, START
            continue
        yield from inserted()
        edit, place = audit[place], place + 1
        if edit == "K":
            yield name, edit, row[2], row[3]
            state = FOLLOW[state][ROLES.index(row[2][0])]
        elif edit == "R":
            yield name, edit, NAMES[GIVEN[state]], row[3]
            state = FOLLOW[state][GIVEN[state]]
    yield from inserted()


def _key(conversation: str) -> Column:
    """The conversation's name as text after an equals sign; empty for null."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{conversation}`").cast("string")), F.lit("")).alias("key")


def _name(df: DataFrame, conversation: str) -> Column:
    """The conversation's name again, in its own type."""
    text = F.when(F.col("key") != "", F.expr("substring(key, 2)"))
    return text.cast(df.schema[conversation].dataType).alias(conversation)


def _prepared(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns under fixed names."""
    return df.select(_key(conversation), F.col(f"`{turn}`").alias("turn"), text_of(role).alias("role"),
                     text_of(text).alias("text"))


def _digest():
    return F.unhex(F.sha2("text", 256)).alias("digest")


def coded_chunks(turns: DataFrame) -> DataFrame:
    """Chunks of each conversation in order, one character a turn: key, chunk, chunks and codes."""
    seen = F.rtrim(F.col("text"), F.lit(WHITE))
    narrow = turns.select("key", "turn", "role", _digest(), (seen == "").alias("blank"),
                          F.substring(seen, -1, 1).isin(".", "!", "?").alias("ended"))
    placed = with_positions(narrow, "key", ["turn", "role", "digest"])
    same = ["key", "role", "digest"]
    repeated = placed.groupBy(*same).agg(F.min("position").alias("first"), F.count("*").alias("copies")).where(
        "copies > 1").drop("copies")
    placed = placed.join(repeated, same, "left")
    fault = F.when(F.col("blank"), 1).when(F.col("position") > F.col("first"), 2).when(~F.col("ended"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    code = F.char(F.lit(ord(FIRST_CODE)) + 4 * kind + fault)
    return placed.groupBy("key", F.floor(F.col("position") / CHUNK).alias("chunk")).agg(
        F.ceil(F.max("size") / CHUNK).alias("chunks"),
        F.array_join(F.sort_array(F.collect_list(F.struct("position", code.alias("code"))))["code"], "").alias("codes"))


TRACED = "audit string, cost long, state int"


def _audit_whole(codes: str) -> tuple[str, int, int]:
    return trace(codes, solve(codes, AT_END)[0], START, True)


def _exits(codes: str, costs: bytes, last: bool) -> bytes:
    """The state after a chunk for each state that it may be entered in."""
    return bytes(trace(codes, costs, state, last)[2] for state in range(4))


def _entries(exits: list[bytes]) -> list[int]:
    """The state in which each chunk of a conversation is entered."""
    states = [START]
    for exit_states in exits[:-1]:
        states.append(exit_states[states[-1]])
    return states


def _settled(chunks: DataFrame) -> DataFrame:
    """Solve the chunks of long conversations until each has started from its right neighbour's costs."""
    run = F.udf(solve, "costs binary, before binary", useArrow=True)
    given = chunks.withColumns({"right": F.lit(bytearray(AT_END)), "costs": F.lit(bytearray())})
    while True:
        solved = cut_lineage(given.withColumn("solved", run("codes", "right", "costs")).select(
            *chunks.columns, "right", "solved.*"))
        neighbour = solved.select("key", (F.col("chunk") - 1).alias("chunk"), F.col("before").alias("found"),
                                  F.substring("codes", 1, 1).alias("next_code"))
        given = solved.drop("before").join(neighbour, ["key", "chunk"], "left")
        if given.where("found != right").isEmpty():
            return given.drop("right", "found")
        given = given.withColumn("right", F.coalesce("found", "right")).drop("found", "next_code")


def _audit_long(chunks: DataFrame) -> DataFrame:
    """Audits of the chunks of long conversations."""
    last = F.col("chunk") == F.col("chunks") - 1
    chunks = cut_lineage(_settled(chunks))
    exits = F.udf(_exits, "binary", useArrow=True)("codes", "costs", last)
    entries = F.udf(_entries, "array<int>", useArrow=True)("exits")
    in_order = F.sort_array(F.collect_list(F.struct("chunk", exits.alias("exits"))))["exits"]
    entries = chunks.groupBy("key").agg(in_order.alias("exits")).select(
        "key", F.posexplode(entries).alias("chunk", "entry"))
    return chunks.join(entries, ["key", "chunk"]).select(
        "key", "chunk", F.concat("codes", F.coalesce("next_code", F.lit(""))).alias("pairs"), "codes",
        F.udf(trace, TRACED, useArrow=True)("codes", "costs", "entry", last).alias("traced"))


def audits(turns: DataFrame) -> DataFrame:
    """Per conversation: counts of faults and of illegal neighbours, and the cost and edits of its repair."""
    chunks = cut_lineage(coded_chunks(turns))
    traced = F.udf(_audit_whole, TRACED, useArrow=True)("codes")
    parts = chunks.where("chunks = 1").select(
        "key", "chunk", F.col("codes").alias("pairs"), "codes", traced.alias("traced"))
    long = chunks.where("chunks > 1")
    if not long.isEmpty():
        parts = parts.unionByName(_audit_long(long))

    def faults(fault: int):
        found = "".join(chr(ord(FIRST_CODE) + 4 * role + fault) for role in range(4))
        return F.sum(F.length("codes") - F.length(F.translate("codes", found, ""))).alias(FAULTS[fault])

    return parts.withColumn("illegal", F.udf(illegal_pairs, "long", useArrow=True)("pairs")).groupBy("key").agg(
        *[faults(fault) for fault in (1, 2, 3)], F.sum("illegal").alias("illegal"), F.sum("traced.cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("chunk", "traced.audit")))["audit"], "").alias("audit"))


def _beside_audits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's audit and then its turns in order, whole conversations to a task.

    Tasks read this as a stream, so a long conversation takes time but no more memory than its audit.
    """
    order = ["key", "is_turn", "turn", "role", "digest"]
    rows = turns.select("*", _digest(), F.lit(True).alias("is_turn"), F.lit(None).cast("string").alias("audit"))
    heads = found.select("key", "audit", F.lit(False).alias("is_turn"))
    return rows.unionByName(heads, allowMissingColumns=True).repartition("key").sortWithinPartitions(*order).select(
        "key", "audit", "role", "text")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("key", "place", "edit", "role", "text")
    rows, place, key = [], 0, None
    for name, edit, role, text in edited(_rows(batches)):
        place, key = (place + 1 if name == key else 0), name
        rows.append((name, place, edit, role, text))
        if len(rows) == 1000:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)), strict=True)))
            rows = []
    if rows:
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)), strict=True)))


def _digest_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def line(key: str | None, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [key], "repaired_sha256": [digest.hexdigest()]})

    key, digest = None, None
    for name, _, role, text in edited(_rows(batches)):
        if name != key:
            if digest:
                yield line(key, digest)
            key, digest = name, sha256()
        else:
            digest.update(b"\n")
        digest.update(f"{role}:{text}".encode())
    if digest:
        yield line(key, digest)


def repaired_turns(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The turns of every conversation after its repair.

    Columns: the conversation, as it is named in ``df``; ``place`` from 0; ``edit``, K for kept, R for a
    changed role and I for a new, empty turn; ``role`` and ``text``. See ``repair_report`` for odd rows.
    """
    turns = _prepared(df, conversation, turn, role, text)
    rows = _beside_audits(turns, cut_lineage(audits(turns))).mapInArrow(
        _write_out, "key string, place long, edit string, role string, text string")
    return rows.select(_name(df, conversation), "place", "edit", "role", "text")


def repair_report(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair, and a digest of the result.

    Turns are ordered by number, null first, and then by role and text, so repeated turns have a fixed
    order. ``gaps`` counts missing turn numbers. A turn's first fault counts: blank, duplicate (role and text
    seen earlier) or truncated (its last visible character ends no sentence). ``illegal`` counts neighbours
    whose roles may not follow each other. ``audit`` has a letter an edit: D delete, I insert, K keep,
    R new role; ``cost`` is their cost. ``repaired_sha256`` covers the turns as ``role:text`` lines.

    A null role or text counts as empty, and null conversation names are one conversation. The
    ids in the first column of ``conversations`` are reported even without turns: with zeros, no edits and the digest
    of nothing. Other columns of ``df`` play no part. An empty table gives an empty report.
    """
    turns = _prepared(df, conversation, turn, role, text)
    found = cut_lineage(audits(turns))
    digests = _beside_audits(turns, found).mapInArrow(_digest_whole, "key string, repaired_sha256 string")
    numbers = turns.groupBy("key").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = numbers.join(found, "key").join(digests, "key", "left")
    if conversations is not None:
        report = conversations.select(_key(conversations.columns[0])).distinct().join(report, "key", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select(_name(df, conversation), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
