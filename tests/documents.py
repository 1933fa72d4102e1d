"""Small decoded match documents built for tests (all values are made up)."""

from __future__ import annotations

import copy

from matchlens import schemas


def player(pid: int, samples: int = 3, name: str | None = None) -> dict:
    p = {f.name: None for f in schemas.PARSED_PLAYER.fields}
    p.update(
        player_id=pid, account_id=1000 + pid, steam_id=2000 + pid, player_name=name or f"p{pid}", team=pid // 5,
        is_radiant=pid < 5, hero_id=10 + pid, hero_name=f"npc_dota_hero_h{pid}", kills=pid, deaths=1, assists=2,
        kda=2.0, net_worth=1000 + pid, lane_efficiency_pct=50.0, teamfight_participation=0.5,
        position_log=[{"tick": 900 + 30 * i, "x": float(i), "y": float(i)} for i in range(samples)],
        net_worth_t=[600 + i for i in range(samples)], xp_t=[10 * i for i in range(samples)],
        gold_t=[i for i in range(samples)],
    )
    return p


def document(match_id: int | None, source_id: int | None = None, players: int = 10, **changes) -> dict:
    doc = {f.name: None for f in schemas.PARSED_MATCH.fields}
    sid = match_id if source_id is None else source_id
    doc.update(
        source_file=f"staging/replays/{sid}.dem", match_id=match_id, leagueid=1, duration_seconds=1800.0,
        duration_minutes=30.0, radiant_win=True, game_start_tick=900, game_end_tick=900 + 1800 * 30,
        players=[player(i) for i in range(players)],
    )
    doc.update(changes)
    return doc


def with_player(doc: dict, index: int, **changes) -> dict:
    d = copy.deepcopy(doc)
    d["players"][index].update(changes)
    return d


def frame(spark, docs: list[dict]):
    return spark.createDataFrame(docs, schemas.PARSED_MATCH)
