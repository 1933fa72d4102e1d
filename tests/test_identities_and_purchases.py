"""Persons behind player rows and item orders, compared with plain Python on the stored tables and on made-up chains."""

import itertools
from collections import Counter, defaultdict

import pytest

from matchlens.operators.components import connected
from matchlens.operators.identities import player_identities
from matchlens.plans import documents, warehouse
from matchlens.sources.tables import read_table

from .conftest import data_dir

PLAYERS = "match_id long, player_id long, account_id long, steam_id long, player_name string, is_radiant boolean"
MATCHES = "match_id long, radiant_team_id long, dire_team_id long"


def people(players, matches):
    """Every row's person by repeatedly merging groups that share a key."""
    teams = {m.match_id: (m.dire_team_id, m.radiant_team_id) for m in matches}
    groups = {}
    for i, p in enumerate(players):
        team = None if p.is_radiant is None else teams.get(p.match_id, (None, None))[p.is_radiant]
        name = (p.player_name or "").strip(" ").lower()
        keys = {("a", p.account_id), ("s", p.steam_id), ("t", (team, name) if team and name else None)}
        keys, rows = {k for k in keys if k[1] is not None}, [i]
        for other in {id(groups[k]): groups[k] for k in keys if k in groups}.values():
            keys |= other[0]
            rows += other[1]
        group = (keys, rows)
        groups |= dict.fromkeys(keys, group) or {("row", i): group}
    for keys, rows in {id(g): g for g in groups.values()}.values():
        first = min((players[i].match_id, players[i].player_id) for i in rows)
        for i in rows:
            yield players[i].match_id, players[i].player_id, *first, len(rows), sum(k[0] == "a" for k in keys)


def check_people(players, matches):
    got = Counter(map(tuple, player_identities(players, matches).collect()))
    assert got == Counter(people(players.collect(), matches.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_of_stored_tables(spark, scale):
    root = data_dir(scale)
    check_people(read_table(spark, root, "player_matches"), read_table(spark, root, "matches"))
    assert warehouse.player_identities(spark, root).count() == read_table(spark, root, "player_matches").count()


def test_people_linked_through_long_chains(spark):
    # Made-up players: each shares an account with the one before and a Steam id with the one after.
    chain = [(i, 0, 100 + i // 2, 500 + (i + 1) // 2, None, True) for i in range(60)]
    odd = [
        (70, 1, None, None, " Ann ", True), (71, 1, None, 900, "ANN", False), (71, 2, 7, 900, "x", None),
        (72, 1, None, None, "Ann", True), (73, 3, None, None, "  ", True), (74, 3, None, None, "Ann", None), (74, 3, None, None, "Ann", None),
    ]
    teams = [(70, 5, 6), (71, 4, 5), (72, 0, 5), (73, 5, 5), (74, 5, 5)]
    players, matches = spark.createDataFrame(chain + odd, PLAYERS), spark.createDataFrame(teams, MATCHES)
    rows = {(r.match_id, r.player_id): r for r in player_identities(players, matches).collect()}
    assert rows[59, 0].first_match_id == 0 and rows[59, 0].games == 60 and rows[59, 0].accounts == 30
    assert rows[71, 2].first_match_id == 70 and rows[71, 2].games == 3 and rows[72, 1].games == 1
    check_people(players, matches)
    check_people(players.limit(0), matches)


def test_components_ignore_nulls_and_self_links(spark):
    links = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "e"), ("f", "f"), (None, "a")], "a string, b string")
    found = defaultdict(set)
    for r in connected(links).collect():
        found[r.component].add(r.id)
    assert sorted(map(sorted, found.values())) == [["a", "b", "c"], ["d", "e"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_item_orders_equal_all_combinations(spark, scale):
    root = data_dir(scale)
    docs = {d.source_file: d.players for d in read_table(spark, root, "parsed_matches").select("source_file", "players").collect()}
    events = documents.match_event_log(spark, root).filter("log = 'purchase_log' AND name IS NOT NULL").collect()
    builds = defaultdict(list)
    for e in sorted(events, key=lambda e: (e.event_seconds, e.entry_index)):
        build = builds[e.source_file, e.roster_position]
        if e.name not in build:
            build.append(e.name)
    heroes, follow, wins = Counter(), Counter(), Counter()
    for (file, place), build in builds.items():
        player = docs[file][place]
        if player.hero_id is not None:
            heroes[player.hero_id] += 1
            for n in range(1, 5):
                for items in itertools.combinations(build, n):
                    follow[player.hero_id, " > ".join(items)] += 1
                    wins[player.hero_id, " > ".join(items)] += player.win == 1
    want = {(*k, n, n / heroes[k[0]], wins[k]) for k, n in follow.items() if n >= 2 and n >= 0.25 * heroes[k[0]]}
    assert set(map(tuple, documents.purchase_orders(spark, root).collect())) == want and want
