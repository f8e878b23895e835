"""Bursts of failed logins equal a walk through them in order, however they
arrive. All emails and passwords are made up for the tests."""

import datetime as dt
import random
import tempfile

import pytest

from lotwise.operators.bursts import failed_logins, join_bursts
from lotwise.streaming import jobs

from .tables import make_logs, make_tables

GAP = dt.timedelta(minutes=10)
NOON = dt.datetime(2026, 3, 1, 12)


def _requests(rng, n):
    email = lambda: rng.choice(["bea@x.test", "BEA@x.test", "béa@x.test", "al@x.test", " al@x.test", "", None])
    at = lambda: NOON + dt.timedelta(minutes=rng.randint(0, 900), seconds=rng.choice([0, 0, 1]))
    return [
        dict(request_seq=i, kind=rng.choice(["login"] * 5 + ["register"]), email=email(),
             password=rng.choice(["Right#1", "wrong", "wrong", "wrong", None]), requested_at=at())
        for i in range(n)
    ]


def _expected(requests):
    fold = lambda s: s.lower().replace("é", "e")
    open_bursts, done = {}, []
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_seq"])):
        if r["kind"] != "login" or not r["email"] or not r["password"]:
            continue
        key = fold(r["email"])
        if (key, r["password"]) == ("bea@x.test", "Right#1"):
            continue
        burst = open_bursts.get(key)
        if burst and r["requested_at"] - burst[4] <= GAP:
            burst[2] += 1
            burst[4] = r["requested_at"]
        else:
            open_bursts[key] = [r["request_seq"], r["email"], 1, r["requested_at"], r["requested_at"]]
            done.append(open_bursts[key])
    return sorted(map(tuple, done))


def _users(spark):
    return make_tables(spark, user_accounts=[dict(user_id=1, email="Bea@x.test", password="Right#1")]).user_accounts


@pytest.mark.parametrize("seed", [1, 2])
def test_bursts_joined_in_parts(spark, seed):
    rng = random.Random(seed)
    requests = _requests(rng, 250)
    single = failed_logins(_users(spark), make_logs(spark, account_requests=requests).account_requests).cache()
    whole = join_bursts(single, GAP)
    parts = [join_bursts(single.where(f"first_request_seq % 3 = {i}"), GAP) for i in range(3)]
    joined = join_bursts(parts[2].unionByName(parts[0]).unionByName(parts[1]), GAP)
    expected = _expected(requests)
    assert sorted(map(tuple, whole.collect())) == expected
    assert sorted(map(tuple, joined.collect())) == expected
    assert max(b[2] for b in expected) > 3 and any(b[2] == 1 for b in expected)


def test_stream_resumes_whatever_the_order(spark):
    requests = _requests(random.Random(3), 120)
    source, out = tempfile.mkdtemp(prefix="lotwise-logins-"), tempfile.mkdtemp(prefix="lotwise-bursts-")
    for name, df in vars(make_tables(spark, user_accounts=[dict(user_id=1, email="Bea@x.test", password="Right#1")])).items():
        df.write.parquet(f"{source}/{name}.parquet")

    def land(rows):
        made = make_logs(spark, account_requests=rows).account_requests
        made.coalesce(1).write.mode("append").parquet(f"{source}/account_requests.parquet")

    land(requests[80:])
    land(requests[:40])
    jobs.login_bursts(spark, source, out, 1)
    land(requests[40:80])
    found = jobs.login_bursts(spark, source, out, 1)
    assert sorted(map(tuple, found.collect())) == _expected(requests)
