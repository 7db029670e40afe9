"""Rings of accounts equal those that a simple union of sets finds."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from eventlens.plans.logins import linked_accounts
from eventlens.sources.tables import SCHEMAS, read_table


def rings(attempts) -> set[tuple]:
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    used = {(user, ip) for user, ip, state in attempts if state == "success" and ip}
    at = defaultdict(list)
    for user, ip in used:
        at[ip].append(user)
    for users in at.values():
        for user in users:
            a, b = sorted((find(users[0]), find(user)))
            root[b] = a
    members, addresses = defaultdict(set), defaultdict(set)
    for user, ip in used:
        members[find(user)].add(user)
        addresses[find(user)].add(ip)
    return {(user, ring, len(users), len(addresses[ring]))
            for ring, users in members.items() if len(users) > 1 for user in users}


def check(logins) -> int:
    found = [tuple(r) for r in linked_accounts(logins).collect()]
    expected = rings([tuple(r) for r in logins.select("user_id", "ip", "login_state").collect()])
    assert len(found) == len(set(found)) and set(found) == expected
    return len(found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rings_of_the_tables(spark, data_dir, folder):
    check(read_table(spark, os.path.join(data_dir, folder), "login_log"))


def test_long_chains_and_crowded_addresses(spark):
    # Made-up logins: a chain of 300 accounts in random order, an address of 500 accounts, pairs, and loners.
    rng = random.Random(4)
    chain = rng.sample(range(1000, 2000), 300)
    uses = [(user, f"chain {i + step}") for i, user in enumerate(chain) for step in (0, 1)]
    uses += [(user, "cafe") for user in range(-250, 250)] + [(5000 + i, f"pair {i // 2}") for i in range(40)]
    uses += [(9000, "own"), (9001, ""), (9002, ""), (9003, None), (9004, None)]
    rows = [(i, user, ip, "success", i) for i, (user, ip) in enumerate(uses * 2)]
    rows += [(len(rows), 9000, "cafe", "fail", 1), (len(rows) + 1, 9000, "cafe", None, 1)]
    assert check(spark.createDataFrame(rows, SCHEMAS["login_log"])) == 300 + 500 + 40


def test_no_logins(spark):
    assert check(spark.createDataFrame([], SCHEMAS["login_log"])) == 0
