"""Conversation repair against a plain shortest-path search, on chat turns made up for the test."""

import heapq
import random

from tasteflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, edit int"
READ = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def _plain_audit(turns):
    """Cheapest audit, first in ASCII order, by Dijkstra over (turns done, state)."""
    seen, faults = set(), []
    for role, text in turns:
        faults.append("blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, state = heapq.heappop(queue)
        if at == len(turns) and state in (0, 3):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        due = "a" if state == 2 else "u"
        heapq.heappush(queue, (cost + 3, audit + "I", at, READ[state, due]))
        if at < len(turns):
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, state))
            if faults[at] in ("", "truncated"):
                more = cost + 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (more + 3, audit + "R", at + 1, READ[state, due]))
                if (state, turns[at][0][:1]) in READ:
                    heapq.heappush(queue, (more, audit + "K", at + 1, READ[state, turns[at][0][:1]]))


def _turns(size, seed):
    pick = random.Random(seed)
    texts = [f"text {n}{end}" for n in range(3 * size + 1) for end in ("", ".", "!")] + ["", " \n"]
    return [(pick.choices(["user", "assistant", "system", "tool", ""], [9, 9, 2, 1, 1])[0], pick.choice(texts)) for _ in range(size)]


def _repaired(spark, conversations):
    rows = [(c, n, *turn, 0) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas().sort_values("place")


def test_repairs_are_the_cheapest_and_first_in_order_also_across_partitions(spark):
    conversations = {n: _turns(1 + n % 9, n) for n in range(150)} | {900: _turns(700, 7)}
    found = _repaired(spark, conversations)
    for conv_id, rows in found.groupby("conv_id"):
        assert (rows.cost.sum(), "".join(rows.edit)) == _plain_audit(conversations[conv_id]), conversations[conv_id]
        roles = "".join(r[0] for r in rows[rows.edit != "D"].role)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
        kept = rows[rows.edit != "I"]
        assert kept.text.tolist() == [text for _, text in conversations[conv_id]]
        initials = [role[:1] for role, _ in conversations[conv_id]]
        assert kept.illegal.tolist() == [False, *(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))]


def test_nulls_repeats_and_no_turns(spark):
    rows = [(1, None, "user", "First.", 0), (1, 5, None, None, 0), (1, 5, "assistant", "Yes.", 0), (1, 5, "assistant", "Yes.", 0), (2, None, None, "x.", 0)]
    found = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values("place")
    assert "".join(found[found.conv_id == 1].edit) == "KDKD" and "".join(found[found.conv_id == 2].edit) == "D"
    assert found[found.conv_id == 1].fault.tolist() == ["", "blank", "", "duplicate"]
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
