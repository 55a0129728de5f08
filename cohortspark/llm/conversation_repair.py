"""Repair the structure of chats with the cheapest edits.

A chat should be an optional system turn followed by pairs of a user and an
assistant turn. Keeping, relabelling, deleting and inserting turns form a
lattice: one layer per turn, one node per role that may follow. The cheapest
path is found by Dijkstra's algorithm from both ends. Where the two searches
meet at equal cost, the path whose edits spell the least string wins.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.text_bytes import WHITE_SPACE

# Nodes of a layer: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_ROLE = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
RELABEL, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
# A turn's code is its role's initial (o for any other), in capitals when its text
# breaks off, or x when it has to go.
MUST_GO = "x"
PIECE = 256
CACHED = 1 << 16


def _edges(code: str | None, node: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a node: letter, cost, turns consumed, next node."""
    made = [(role, to) for role, to in AFTER_ROLE[node].items() if role != "s"]
    out = [("I", INSERT, 0, to) for _, to in made]
    if code is None:
        return out
    out.append(("D", DELETE, 1, node))
    if code != MUST_GO:
        broken = UNFINISHED if code.isupper() else 0
        out += [("R", RELABEL + broken, 1, to) for _, to in made]
        if code.lower() in AFTER_ROLE[node]:
            out.append(("K", broken, 1, AFTER_ROLE[node][code.lower()]))
    return out


def cheapest_edits(codes: str, first: int, last: int) -> tuple[int, str] | None:
    """Cost and letters of the best path through all turns from one node to another.

    The heaps order nodes by cost, then by layer, so every equally cheap way
    into a node is known before the node is left. Both sides go on until no
    crossing can cost as little as the best one.
    """
    n = len(codes)
    back = {}
    for layer in range(n + 1):
        for node in AFTER_ROLE:
            for letter, cost, step, to in _edges(codes[layer] if layer < n else None, node):
                back.setdefault((layer + step, to), []).append((letter, cost, (layer, node)))
    labels = [{(0, first): (0, "")}, {(n, last): (0, "")}]
    heaps, done, best = [[(0, 0, first)], [(0, -n, last)]], [set(), set()], None
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0] < heaps[0][0])
        cost, layer, node = heapq.heappop(heaps[side])
        here = (abs(layer), node)
        if here in done[side]:
            continue
        done[side].add(here)
        so_far = labels[side][here][1]
        if side:
            steps = back.get(here, [])
        else:
            steps = [(letter, price, (layer + step, to)) for letter, price, step, to in _edges(codes[layer] if layer < n else None, node)]
        for letter, price, there in steps:
            label = (cost + price, letter + so_far if side else so_far + letter)
            if there not in labels[side] or label < labels[side][there]:
                labels[side][there] = label
                heapq.heappush(heaps[side], (label[0], -there[0] if side else there[0], there[1]))
            if there in labels[1 - side]:
                ahead, behind = labels[0][there], labels[1][there]
                crossing = (ahead[0] + behind[0], ahead[1] + behind[1])
                best = crossing if best is None else min(best, crossing)
        if here in labels[1 - side]:
            crossing = (labels[0][here][0] + labels[1][here][0], labels[0][here][1] + labels[1][here][1])
            best = crossing if best is None else min(best, crossing)
    return best


def repair_plan(pieces: list[str], search: Callable = cheapest_edits) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of one chat, given as pieces of codes.

    Pieces are searched one by one from every node they can begin in, so time
    and memory grow with the number of turns only.
    """
    reached = {START: (0, "")}
    for k, codes in enumerate(pieces):
        ahead = {}
        for first, (cost, letters) in reached.items():
            for last in (COMPLETE if k == len(pieces) - 1 else AFTER_ROLE):
                found = search(codes, first, last)
                if found:
                    label = (cost + found[0], letters + found[1])
                    ahead[last] = min(ahead.get(last, label), label)
        reached = ahead
    return min(reached[node] for node in COMPLETE if node in reached)


def _ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> tuple[DataFrame, list]:
    """Turns under fixed names with the order in which a chat is read."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    named = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"),
                         F.unhex(F.md5(text.cast("binary"))).alias("text_key"), text.alias("text"))
    return named, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_key")]


def find_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Faults and the cheapest repair of every chat, one row each.

    Turns are read by number, nulls first, ties by role and a digest of the text;
    null roles and texts count as empty. A turn is ``blank``, else a
    ``duplicate`` of an earlier one in role and text, else ``truncated`` when it
    does not end in ``.``, ``!`` or ``?``. ``gaps`` counts missing numbers,
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has one
    letter per edit: Keep, Relabel, Delete, Insert. A table without rows gives none.

    No text is shuffled, and a chat is gathered as one letter per turn, which is
    the size of its audit.
    """
    named, order = _ordered(turns, conv_col, turn_col, role_col, text_col)
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE.decode())), -1, 1)
    rows = named.withColumn("ending", ending).drop("text")
    read = Window.partitionBy("conv_id").orderBy(*order)
    rows = rows.withColumns({"number": F.row_number().over(read), "turn_before": F.lag("turn").over(read),
                             "role_before": F.lag("role").over(read)})
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("number")) > 1
    initial = F.substring("role", 1, 1)
    fault = (F.when(F.col("ending") == "", "blank").when(copy, "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    pair = F.concat(F.substring("role_before", 1, 1), initial)
    rows = rows.withColumn("fault", fault).withColumns({
        "code": (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
                 .when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)),
        "illegal": (~pair.isin("su", "ua", "au")).cast("int"),
        "new_turn": (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).cast("int"),
        "piece": F.floor((F.col("number") - 1) / PIECE)})
    faults = ("blank", "duplicate", "truncated")
    in_order = lambda at, value: F.transform(F.array_sort(F.collect_list(F.struct(at, value))), lambda x: x[value])
    pieces = rows.groupBy("conv_id", "piece").agg(
        F.array_join(in_order("number", "code"), "").alias("codes"), F.min("turn").alias("least"), F.max("turn").alias("most"),
        F.sum("new_turn").alias("turns"), F.sum(F.coalesce("illegal", F.lit(0))).alias("illegal"),
        *[F.sum((F.coalesce(F.col("fault") == f, F.lit(False))).cast("int")).alias(f) for f in faults])
    chats = pieces.groupBy("conv_id").agg(
        in_order("piece", "codes").alias("pieces"),
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in (*faults, "illegal")])

    @F.pandas_udf("cost long, audit string")
    def plan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = lru_cache(CACHED)(cheapest_edits)  # short chats share few patterns
        for pieces in batches:
            yield pd.DataFrame([repair_plan(list(p), search) for p in pieces], columns=["cost", "audit"])

    return chats.withColumn("plan", plan("pieces")).select(
        "conv_id", "gaps", *faults, "illegal", "plan.cost", "plan.audit")


def apply_repairs(turns: DataFrame, repairs: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns: ``conv_id, place, edit, turn, role, text``.

    Each chat's audit is read ahead of its turns, which stream through a task in
    order, so no chat is held in memory. Rows come out grouped by chat and in
    order within their partition. Inserted turns have no number and no text.
    """
    named, order = _ordered(turns, conv_col, turn_col, role_col, text_col)
    plans = repairs.select("conv_id", "audit")
    both = named.unionByName(plans, allowMissingColumns=True)
    rows = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
    columns = ["conv_id", "audit", "turn", "role", "text"]
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, at, place, before = "", 0, 0, ""
        for batch in batches:
            audits, roles = batch.column("audit").to_pylist(), batch.column("role").to_pylist()
            source, places, edits, new_roles = [], [], [], []
            for row, audit in enumerate(audits):
                if audit is not None:
                    letters, at, place, before = audit, 0, 0, ""
                else:
                    edit = letters[at]
                    at += 1
                    if edit != "D":
                        role = roles[row] if edit == "K" else "assistant" if before == "u" else "user"
                        place, before = place + 1, role[:1]
                        source.append(row), places.append(place), edits.append(edit), new_roles.append(role)
                while at < len(letters) and letters[at] == "I":
                    role = "assistant" if before == "u" else "user"
                    at, place, before = at + 1, place + 1, role[:1]
                    source.append(row), places.append(place), edits.append("I"), new_roles.append(role)
            made = pa.array([e == "I" for e in edits], pa.bool_())
            taken = pa.array(source, pa.int64())
            turn, text = batch.column("turn").take(taken), batch.column("text").take(taken)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(taken), pa.array(places, pa.int64()), pa.array(edits, pa.string()),
                 pc.if_else(made, pa.scalar(None, turn.type), turn), pa.array(new_roles, pa.string()),
                 pc.if_else(made, "", text)], ["conv_id", "place", "edit", "turn", "role", "text"])

    return rows.select(*columns).mapInArrow(
        run, f"conv_id {types['conv_id']}, place long, edit string, turn {types['turn']}, role string, text string")


def chat_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each chat's ``role:text`` lines.

    Takes the rows of ``apply_repairs`` as they come, grouped and in order. Each
    digest is fed line by line; a chat without turns has no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, digest = None, None
        for batch in batches:
            ids, done = batch.column("conv_id"), ([], [])
            for row, (place, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("place", "role", "text")))):
                if place == 1:
                    if digest:
                        done[0].append(chat), done[1].append(digest.hexdigest())
                    chat, digest = ids[row].as_py(), hashlib.sha256()
                digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(done[0], ids.type), pa.array(done[1], pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([chat], ids.type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    rows = repaired.select("conv_id", "place", "role", "text")
    return rows.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, sha256 string")
