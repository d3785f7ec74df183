from tests.conftest import duck
from whalewatch.operators.integrity import Reference, entity_set_integrity
from whalewatch.sources.extract import sql_extract


def test_null_repeated_and_orphan_keys(spark):
    parents = spark.createDataFrame([(1,), (2,), (2,), (None,)], "user_id long")
    children = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 3), (13, 2)], "event_id long, user_id long")
    out = entity_set_integrity({"users": parents, "events": children}, {"users": "user_id", "events": "event_id"},
                               [Reference("events", "user_id", "users", "user_id")])
    got = {(r.entity, r.column, r.check): (r.bad_rows, r.total_rows) for r in out.collect()}
    assert got == {
        ("users", "user_id", "null_key"): (1, 4),
        ("users", "user_id", "duplicate_key"): (2, 4),
        ("events", "event_id", "null_key"): (0, 5),
        ("events", "event_id", "duplicate_key"): (2, 5),
        ("events", "user_id", "orphan"): (2, 5),
    }


def test_sql_extract_with_named_parameters(spark, sf01):
    q = "SELECT lower(trim(platform)) AS platform, count(*) AS n FROM accounts WHERE signup_ts >= :since GROUP BY 1"
    got = sorted(tuple(r) for r in sql_extract(spark, sf01, q, {"since": "2017-01-01"}).collect())
    want = sorted(duck(sf01).execute(q.replace(":since", "TIMESTAMP '2017-01-01'")).fetchall())
    assert got == want
