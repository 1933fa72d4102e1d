"""Each data-quality rule fires on one bad document and stays quiet on a good one."""

import pytest

from matchlens.operators import builders, quality

from .documents import document, frame, with_player


def rules(spark, docs):
    d = builders.documents(frame(spark, docs))
    return {(r.match_id, r.rule, r.severity) for r in quality.all_checks(d).collect()}


def test_good_document_passes(spark):
    d = builders.documents(frame(spark, [document(11)]))
    gate = quality.quality_gate(d).collect()
    assert [(g.match_id, g.accepted, g.errors, g.warnings, g.notes) for g in gate] == [(11, True, 0, 0, 0)]


@pytest.mark.parametrize(
    "doc,expected",
    [
        (document(12, source_id=13), {(13, "match_identity", "error")}),
        (document(None, source_id=14),
         {(14, "match_identity", "error"), (14, "match_id_null", "error"), (14, "key_null", "error")}),
        (with_player(document(15), 3, xp_t=[1, 2]), {(15, "series_lengths", "error"), (15, "player_count", "error")}),
        (document(16, radiant_win=None), {(16, "radiant_win_null", "warning")}),
        (document(17, duration_seconds=None), {(17, "duration_null", "warning")}),
        (document(18, players=9), {(18, "player_rows", "error"), (18, "player_count", "error")}),
        (with_player(document(19), 0, hero_id=None), {(19, "hero_id_null", "error")}),
        (with_player(document(20), 0, account_id=None), {(20, "account_id_null", "warning")}),
        (with_player(document(21), 0, lane_efficiency_pct=-1.0), {(21, "lane_efficiency_range", "note")}),
        (with_player(document(22), 0, lane_efficiency_pct=111.0), {(22, "lane_efficiency_range", "note")}),
        (with_player(document(23), 0, lane_efficiency_pct=100.0), set()),
        (with_player(document(24), 0, lane_efficiency_pct=None), set()),
        (with_player(document(25), 2, net_worth_t=[600, None, 602]), {(25, "net_worth_null", "warning")}),
        (with_player(document(26), 2, xp_t=[0, None, 20]), {(26, "xp_null", "warning")}),
        (with_player(document(27), 2, position_log=[{"tick": None, "x": 0.0, "y": 0.0}, {"tick": 930, "x": 1.0, "y": 1.0},
                                                    {"tick": 960, "x": 2.0, "y": 2.0}]), {(27, "tick_null", "error")}),
        (with_player(document(28), 4, player_id=3), {(28, "duplicate_sample", "error"), (28, "player_count", "error")}),
        (with_player(document(29), 4, player_id=None), {(29, "key_null", "error"), (29, "player_count", "error")}),
    ],
)
def test_rule_fires(spark, doc, expected):
    assert rules(spark, [doc]) == expected


def test_no_samples(spark):
    doc = document(30)
    for p in doc["players"]:
        p.update(position_log=[], net_worth_t=[], xp_t=[])
    assert rules(spark, [doc]) == {(30, "no_samples", "error")}


def test_two_documents_for_one_id(spark):
    docs = [document(31), document(31, source_id=31) | {"source_file": "other/31.dem"}]
    found = rules(spark, docs)
    assert (31, "match_rows", "error") in found
    assert (31, "duplicate_sample", "error") in found


def test_identical_copies_count_once(spark):
    assert rules(spark, [document(32), document(32)]) == set()


def test_gate_counts_and_rejects(spark):
    docs = [document(40), with_player(document(41), 0, hero_id=None, account_id=None)]
    gate = {g.match_id: g for g in quality.quality_gate(builders.documents(frame(spark, docs))).collect()}
    assert gate[40].accepted and not gate[41].accepted
    assert (gate[41].errors, gate[41].warnings) == (1, 1)


def test_bad_documents_match_reference_sql(spark, scratch):
    import duckdb

    from .compare import diff, rows_of_duck, rows_of_spark

    docs = [
        document(12, source_id=13), document(None, source_id=14), with_player(document(15), 3, xp_t=[1, 2]),
        document(18, players=9), with_player(document(20), 0, account_id=None),
        with_player(document(21), 0, lane_efficiency_pct=-1.0),
        with_player(document(25), 2, net_worth_t=[600, None, 602]),
        with_player(with_player(document(28), 4, player_id=3), 5, player_id=3),
        with_player(document(29), 4, player_id=None),
        document(31), document(31, source_id=31) | {"source_file": "other/31.dem"}, document(32), document(32),
    ]
    path = f"{scratch}/parsed"
    frame(spark, docs).coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW parsed_matches AS SELECT * FROM read_parquet('{path}/*.parquet')")
    d = builders.documents(spark.read.parquet(path))
    got = quality.all_checks(d)
    want = quality.CHECK_RULES_SQL + "SELECT match_id, dataset, rule, severity, observed FROM rules"
    assert diff(rows_of_spark(got), rows_of_duck(con, want, got.columns)) == ""
    gate = quality.quality_gate(d)
    assert diff(rows_of_spark(gate), rows_of_duck(con, quality.QUALITY_GATE_SQL, gate.columns)) == ""
