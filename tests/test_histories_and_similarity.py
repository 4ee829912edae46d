"""Sessions, transitions and similar items against plain loops, with one account that rates nearly everything."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

from tasteflow import schemas
from tasteflow.operators import histories, indexing

PICK = Random(4)
ROWS = sorted(
    {(u, PICK.randrange(40), float(PICK.randint(1, 5)), PICK.randrange(0, 40 * 86400, 600)) for u in range(1, 25) for _ in range(PICK.randint(1, 15))}
    | {(0, i % 40, float(PICK.randint(3, 5)), n * 1200 + 1200 * (n // 700)) for n, i in enumerate(range(2100))}
)


def _by_user():
    found = defaultdict(list)
    for user, item, _, ts in ROWS:
        found[user].append((ts, item))
    return {user: sorted(rows) for user, rows in found.items()}


def test_sessions_equal_a_plain_loop_also_across_weeks(spark):
    expected = []
    for user, rows in _by_user().items():
        visits = [[rows[0]]]
        for before, row in pairwise(rows):
            if row[0] - before[0] > histories.SESSION_GAP:
                visits.append([])
            visits[-1].append(row)
        expected += [(user, v[0][0], v[-1][0], len(v), len({item for _, item in v})) for v in visits]
    assert max(e[2] - e[1] for e in expected) > histories.WEEK
    assert sorted(map(tuple, histories.rating_sessions(spark.createDataFrame(ROWS, schemas.RATINGS)).collect())) == sorted(expected)


def test_sessions_shuffle_all_ratings_once(spark, scratch_dir):
    spark.createDataFrame(ROWS, schemas.RATINGS).write.parquet(f"{scratch_dir}/ratings")
    sessions = histories.rating_sessions(spark.read.parquet(f"{scratch_dir}/ratings"))
    sessions.collect()
    plan = sessions._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1


def test_transitions_follow_first_ratings(spark):
    users = Counter()
    for rows in _by_user().values():
        firsts = {}
        for ts, item in rows:
            firsts.setdefault(item, ts)
        users.update(pairwise(sorted(firsts, key=lambda item: (firsts[item], item))))
    total = Counter()
    for (item, _), n in users.items():
        total[item] += n
    found = histories.next_item_transitions(spark.createDataFrame(ROWS, schemas.RATINGS)).collect()
    assert {(r.item_id, r.next_item_id): (r.users, r.share) for r in found} == {pair: (n, n / total[pair[0]]) for pair, n in users.items()}


def test_few_ids_are_numbered_in_few_partitions(spark):
    ids = spark.range(100).repartition(8)
    assert indexing.dense_index(ids, ["id"]).where("id = idx").count() == 100
    assert indexing.dense_index(ids, ["id"]).rdd.getNumPartitions() == 1
