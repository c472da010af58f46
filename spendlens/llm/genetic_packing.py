"""Pack documents into as few token sequences as possible with a grouping genetic algorithm.

A plan says how many sequences hold which lengths, so it is as small for billions of documents as for thousands.
Each island is a population of plans in a task of its own. A child takes over well-filled sequences of one parent
whole, then those of the other parent as far as no piece is placed twice, and puts the displaced pieces where they
fit best. After every epoch of some generations, each island's best plans also move on to the next island. The
search ends when no better plan can exist, or when some epochs in a row have found none.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import packing
from spendlens.llm.packing import CAPACITY, cut_documents, place_pieces
from spendlens.llm.storage import stored

END_ID = 0
ISLANDS, GENERATIONS = 8, 2
# The search gives up after this many epochs that brought no plan with fewer sequences.
PATIENCE = 2
POPULATION, ELITE = 8, 2
SEED = 23

# What a sequence holds: (length, pieces of it), shortest first.
Contents = tuple[tuple[int, int], ...]


class Plan:
    """How many sequences hold which pieces, found by the room they have left."""

    def __init__(self, capacity: int, groups: Iterable[tuple[Contents, int]] = ()):
        self.capacity = capacity
        self.by_room: dict[int, dict[Contents, int]] = {}
        # Bit r is set if some sequence has room r.
        self.rooms = 0
        for contents, times in groups:
            self.add(contents, times)

    def groups(self) -> list[tuple[Contents, int]]:
        """(contents, sequences that hold them), fullest first."""
        return [group for room in sorted(self.by_room) for group in self.by_room[room].items()]

    def cost(self) -> tuple[int, int]:
        """Number of sequences; of equal plans, the one with both fuller and emptier sequences costs less."""
        sizes = [(self.capacity - room, sum(own.values())) for room, own in self.by_room.items()]
        return sum(n for _, n in sizes), -sum(n * size * size for size, n in sizes)

    def add(self, contents: Contents, times: int) -> None:
        room = self.capacity - sum(length * n for length, n in contents)
        own = self.by_room.setdefault(room, {})
        own[contents] = own.get(contents, 0) + times
        self.rooms |= 1 << room

    def take(self, room: int, most: int) -> tuple[Contents, int]:
        """Remove up to ``most`` sequences that hold the same and have exactly ``room`` left."""
        own = self.by_room[room]
        contents, times = own.popitem()
        if times > most:
            own[contents] = times - most
        elif not own:
            del self.by_room[room]
            self.rooms ^= 1 << room
        return contents, min(times, most)

    def best_fit(self, pieces: Iterable[tuple[int, int]]) -> None:
        """Put (length, number) into the sequences with the least room that is enough, or into new ones."""
        for length, left in pieces:
            while left:
                fitting = self.rooms >> length
                room = length + (fitting & -fitting).bit_length() - 1 if fitting else self.capacity
                each = min(room // length, left)
                contents, times = self.take(room, left // each) if fitting else ((), left // each)
                more = dict(contents)
                more[length] = more.get(length, 0) + each
                self.add(tuple(sorted(more.items())), times)
                left -= each * times


def read_plan(text: str, capacity: int) -> Plan:
    """The plan whose ``groups`` were written as JSON."""
    return Plan(capacity, ((tuple(map(tuple, contents)), times) for contents, times in json.loads(text)))


def random_plan(counts: Mapping[int, int], capacity: int, rng: random.Random) -> Plan:
    """All pieces put where they fit best, in random order of their lengths."""
    plan, lengths = Plan(capacity), sorted(counts.items())
    rng.shuffle(lengths)
    plan.best_fit(lengths)
    return plan


def crossed(one: Plan, other: Plan, counts: Mapping[int, int], rng: random.Random) -> Plan:
    """A child with every second well-filled sequence of ``other``, what it can keep of ``one``, and the rest put back."""
    child, left = Plan(one.capacity), dict(counts)

    def fullest(plan: Plan, share: float) -> Iterator[tuple[Contents, int]]:
        wanted = share * plan.cost()[0]
        for contents, times in plan.groups():
            if wanted <= 0:
                return
            yield contents, times
            wanted -= times

    def inherit(contents: Contents, times: int) -> None:
        times = min(times, *(left[length] // n for length, n in contents))
        if times:
            child.add(contents, times)
            for length, n in contents:
                left[length] -= n * times

    for group in fullest(other, rng.random()):
        if rng.random() < 0.5:
            inherit(*group)
    for group in fullest(one, 1 - rng.random() ** 2):
        inherit(*group)
    child.best_fit(sorted(((length, n) for length, n in left.items() if n), reverse=True))
    return child


def fewest_possible(counts: Mapping[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below: all ids have to fit, and no two long pieces share one."""
    total = sum(length * n for length, n in counts.items())
    return max(-(-total // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))


def evolved(plans: list[Plan], counts: Mapping[int, int], generations: int, rng: random.Random) -> list[Plan]:
    """The best plans after some generations, best first; none is worse than the best one given."""
    size, enough = len(plans), fewest_possible(counts, plans[0].capacity)
    plans = sorted(plans, key=Plan.cost)
    for _ in range(generations):
        if plans[0].cost()[0] <= enough:
            break
        children = [crossed(*rng.sample(plans, 2), counts, rng) for _ in range(size)]
        plans = sorted(plans + children, key=Plan.cost)[:size]
    return plans


def search_plan(
    spark: SparkSession,
    counts: Mapping[int, int],
    capacity: int,
    islands: int = ISLANDS,
    generations: int = GENERATIONS,
    patience: int = PATIENCE,
    seed: int = SEED,
) -> packing.Plan:
    """The best plan found for ``counts`` (length -> pieces), the same for the same arguments."""
    if not counts:
        return []

    def live(population: pd.DataFrame) -> pd.DataFrame:
        island, epoch = int(population["island"][0]), int(population["epoch"][0])
        rng = random.Random(f"{seed} {epoch} {island}")
        plans = [read_plan(text, capacity) for text in sorted(population["plan"].dropna())]
        plans = plans or [random_plan(counts, capacity, rng) for _ in range(POPULATION)]
        best = evolved(plans, counts, generations, rng)[:POPULATION]
        rows = [(island, epoch + 1, *map(float, plan.cost()), json.dumps(plan.groups())) for plan in best]
        rows += [((island + 1) % islands, *row[1:]) for row in rows[:ELITE]]
        return pd.DataFrame(rows, columns=["island", "epoch", "sequences", "spread", "plan"])

    living = spark.range(islands).selectExpr("id as island", "0L as epoch", "cast(null as string) as plan")
    fewest, waited = math.inf, 0
    while fewest > fewest_possible(counts, capacity) and waited < patience:
        # One task per island, which an ordinary grouping of so few rows would not give.
        apart = living.repartitionByRange(islands, "island").groupBy("island")
        kind = "island long, epoch long, sequences double, spread double, plan string"
        living = stored(apart.applyInPandas(live, kind), "plans")
        best = living.orderBy("sequences", "spread", "plan").first()
        waited = waited + 1 if best["sequences"] >= fewest else 0
        fewest = best["sequences"]
    return [(times, dict(contents)) for contents, times in json.loads(best["plan"])]


def pack_tightly(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset: one row per piece of ``docs`` (doc_id, text).

    A document's ids are those of its text (NULL: none) and a final end id. Only documents longer than
    ``capacity`` are cut, into pieces of that length after a first one that may be shorter. ``piece`` numbers
    them from 0, and ``start`` counts the ids before. ``tokenizer`` is the content of a tokenizer file. Other
    columns are ignored, repeated rows are packed as often as they come, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = cut_documents(docs, capacity, tokenizer, END_ID, short_first=True)
    placed = place_pieces(pieces, lambda counts: search_plan(spark, counts, capacity))
    piece = F.ceil(F.col("start") / capacity).cast("int").alias("piece")
    return placed.select("doc_id", piece, "start", "length", "ids_crc32", "sequence_id", "offset")
