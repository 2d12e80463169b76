"""References in shared copies, with a secret made up for the tests."""

import hashlib
import hmac

from pyspark.sql import functions as F

from fraudlane.operators.pseudonyms import keyed_hash
from fraudlane.plans.sharing import share_pseudonymised_tables
from fraudlane.sources.tables import read_table


def test_keyed_hash_is_hmac(spark):
    texts = ["", "C0000000001", "é ", "x" * 200]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for secret in (b"k", b"s" * 64, b"longer than a block " * 9):
        hashed = df.select("t", keyed_hash(spark, secret)(F.col("t").cast("binary")).alias("h"))
        assert dict(map(tuple, hashed.collect())) == {t: hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts}


def test_secret_stays_out_of_plans(spark, capsys):
    secret = b"made up for this test"
    spark.range(1).select(keyed_hash(spark, secret)(F.lit("a").cast("binary"))).explain("extended")
    plan = capsys.readouterr().out.lower()
    padded = secret.ljust(64, b"\0")
    assert "sha2" in plan
    assert not any(bytes(b ^ pad for b in padded).hex()[:16] in plan for pad in (0, 0x36, 0x5C))


def test_copies_join_like_the_originals(spark, sf001, tmp_path):
    ledger, verdicts = read_table(spark, sf001, "tx_ledger"), read_table(spark, sf001, "verdicts")
    copy = share_pseudonymised_tables(spark, sf001, "one", str(tmp_path / "a"))
    given = spark.read.parquet(str(tmp_path / "a" / "verdicts.parquet"))
    assert copy.join(given, "tx_ref").count() == ledger.join(verdicts, "tx_id").count()
    assert given.where("reviewer_ref IS NULL").count() == verdicts.where("labeled_by IS NULL").count()
    assert copy.select("client_ref").distinct().count() == ledger.select("client_id").distinct().count()
    shown = {value for row in copy.collect() for value in row if isinstance(value, str)}
    assert not shown & {row[0] for row in ledger.select(F.explode(F.array("tx_id", "client_id", "ip_address"))).collect()}

    refs = {row[0] for row in copy.select("client_ref").collect()}
    again = share_pseudonymised_tables(spark, sf001, "one", str(tmp_path / "b"))
    assert refs == {row[0] for row in again.select("client_ref").collect()}
    for other in (share_pseudonymised_tables(spark, sf001, "two"), share_pseudonymised_tables(spark, sf001)):
        assert not refs & {row[0] for row in other.select("client_ref").collect()}
