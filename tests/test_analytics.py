"""Graph components, near duplicates, sketches and models against exact answers.

Bodies, addresses and messages built here are made up for the test.
"""

import random
import re
from collections import Counter

import pytest

from conftest import empty_tables, utc
from mailyard.operators.components import connected_components
from mailyard.operators.similarity import similar_pairs
from mailyard.plans import analytics, inputs


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(300))
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(100, 160)]  # a long chain
    edges += [(5, 5)]
    want = _union_find(nodes, edges)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "a long, b long"),
    ).collect()
    assert {r["node"]: r["component"] for r in got} == want


def _text(rng, n):
    vocab = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa", "lam", "mu"]
    return " ".join(rng.choice(vocab) + str(rng.randrange(40)) for _ in range(n))


def _shingles(text):
    words = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 20 else None


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(3)
    docs = {}
    for i in range(40):
        base = _text(rng, 120)
        docs[(i, 0)] = base
        words = base.split()
        for v in range(1, 4):
            changed = list(words)
            for _ in range(v * 2):
                changed[rng.randrange(len(changed))] = "x" + str(rng.randrange(10**6))
            docs[(i, v)] = " ".join(changed)
    docs[(99, 0)] = docs[(0, 0)]               # exact copy
    docs[(99, 1)] = docs[(0, 0)]               # and another
    docs[(98, 0)] = "too short to count"       # under 20 words
    docs[(97, 0)] = None
    sets = {k: _shingles(v) for k, v in docs.items() if v}
    truth = {}
    keys = sorted(k for k, s in sets.items() if s)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                truth[(a, b)] = j
    df = spark.createDataFrame(
        [((k[0], k[1]), v) for k, v in docs.items()], "doc struct<g:int,v:int>, text string"
    )
    got = {((r["doc_a"]["g"], r["doc_a"]["v"]), (r["doc_b"]["g"], r["doc_b"]["v"])): r["similarity"]
           for r in similar_pairs(df).collect()}
    assert len(truth) > 40
    assert set(got) <= set(truth)
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)
    for pair, sim in got.items():
        assert sim == pytest.approx(truth[pair])


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """A small archive with one hot sender, threads and two clusters of people."""
    rng = random.Random(5)
    messages, addresses, raw = [], [], []
    for uid in range(1, 401):
        box = "Bulk Mail" if uid % 4 == 0 else "Inbox"
        month = 1 + uid % 12
        sent = f"{1 + uid % 27} {['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month - 1]} 2016 10:00:00 +0000"
        host = "hot.example.com" if uid % 3 == 0 else f"h{uid % 17}.example.com"
        sender = f"s{uid % 50}@{host}"
        body = ("win free prize offer " if box == "Bulk Mail" else "meeting notes project team ") * rng.randint(5, 30)
        messages.append((uid, "Me <me@home.org>", f"S <{sender}>", f"subject {uid}", None, sent, None, box, body))
        addresses.append((uid, "from", sender, "S", host, box, 0))
        addresses.append((uid, "to", "me@home.org", "Me", "home.org", box, 0))
        group = "a" if uid % 2 else "b"
        addresses.append((uid, "cc", f"{group}{uid % 7}@team.org", None, "team.org", box, 1))
    hosts = [("hot.example.com", None)] + [(f"h{i}.example.com", "shopping" if i % 2 else "personal") for i in range(17)]
    hosts += [("home.org", "personal")]
    for uid in range(1, 41):
        parent = f"<m{uid // 2}@x>" if uid > 1 else ""
        content = (f"Message-ID: <m{uid}@x>\r\n" + (f"In-Reply-To: {parent}\r\n" if parent else "")
                   + "Subject: t\r\n\r\nbody").encode()
        raw.append(("Inbox", uid, utc(2016, 1, 1), content))
    raw.append(("Sent", 1, utc(2016, 1, 1), b"Message-Id: <m1@x>\r\n\r\nsame id, no reply"))
    raw.append(("Inbox", 500, utc(2016, 1, 1), b"In-Reply-To: <nobody@x>\r\n\r\norphan"))
    raw.append(("Inbox", 501, utc(2016, 1, 1), b"In-Reply-To: <nobody@x>\r\n\r\norphan too"))
    root = str(tmp_path_factory.mktemp("archive"))
    return empty_tables(spark, root, stored_messages=messages, mail_addresses=addresses, mail_hosts=hosts,
                        raw_mail=raw)


def test_quantiles_within_rank_error(spark, archive):
    got = analytics.approx_body_length_quantiles(spark, archive).collect()
    lengths = {}
    for r in inputs.messages(spark, archive, "body").collect():
        lengths.setdefault(r["mailbox"], []).append(len(r["body"]))
    for r in got:
        values = sorted(lengths[r["mailbox"]])
        n = len(values)
        lo = sum(1 for v in values if v < r["length_at_p"])
        hi = sum(1 for v in values if v <= r["length_at_p"])
        assert lo - 0.01 * n <= r["p"] * n <= hi + 0.01 * n + 1


def test_distinct_senders_close_to_exact(spark, archive):
    got = {r["month"]: r["approx_senders"] for r in analytics.approx_distinct_senders_per_month(spark, archive).collect()}
    exact = Counter()
    seen = set()
    for uid in range(1, 401):
        month = 1 + uid % 12
        key = (month, f"s{uid % 50}@{'hot.example.com' if uid % 3 == 0 else f'h{uid % 17}.example.com'}")
        if key not in seen:
            seen.add(key)
            exact[month] += 1
    assert len(got) == 12
    for month_date, approx in got.items():
        assert abs(approx - exact[month_date.month]) <= 0.05 * exact[month_date.month]


def test_heavy_hitters(spark, archive):
    rows = {r["host_name"]: r["est_rows"] for r in analytics.approx_top_sender_hosts(spark, archive).collect()}
    assert rows["hot.example.com"] == 133
    assert all(v >= 4 for v in rows.values())


def test_reply_threads(spark, archive):
    rows = {(r["mailbox"], r["uid"]): (r["thread_id"], r["thread_size"])
            for r in analytics.reply_threads(spark, archive).collect()}
    assert rows[("Inbox", 40)] == ("Inbox/1", 41)
    assert rows[("Sent", 1)] == ("Inbox/1", 41)     # shares the replied-to id
    assert rows[("Inbox", 500)] == ("Inbox/500", 1)  # no message has that id
    assert rows[("Inbox", 501)] == ("Inbox/501", 1)


def test_correspondent_components(spark, archive):
    rows = {r["email_address"]: (r["component"], r["size"])
            for r in analytics.correspondent_components(spark, archive).collect()}
    assert "me@home.org" not in rows
    sizes = Counter(v for v in rows.values())
    assert sum(sizes.values()) == len(rows)
    for address, (component, size) in rows.items():
        assert component <= address
        assert sum(1 for c, _ in rows.values() if c == component) == size


def test_bulk_classifier_learns_folder(spark, archive):
    scored = analytics.bulk_mail_classifier(spark, archive).collect()
    assert scored and all(r["mailbox"] != "Bulk Mail" for r in scored)
    assert sum(1 for r in scored if not r["predicted_bulk"]) >= 0.9 * len(scored)


def test_host_classifier_suggests_known_categories(spark, archive):
    rows = analytics.host_category_classifier(spark, archive).collect()
    assert [r["host_name"] for r in rows] == ["hot.example.com"]
    assert rows[0]["suggested_category"] in {"shopping", "personal"}


def test_bulk_classifier_held_out(spark, archive):
    metrics = analytics.bulk_mail_holdout_metrics(spark, archive)
    assert metrics["accuracy"] >= 0.9 and metrics["auc"] >= 0.9


def test_bulk_classifier_beats_the_common_answer(spark, data_dir):
    metrics = analytics.bulk_mail_holdout_metrics(spark, f"{data_dir}/sf0.1")
    assert metrics["accuracy"] > metrics["baseline"] + 0.03 and metrics["auc"] > 0.7


def test_host_classifier_beats_the_common_category(spark, data_dir):
    rows = analytics.host_category_holdout(spark, f"{data_dir}/sf0.1").collect()
    right = sum(r["category"] == r["suggested_category"] for r in rows)
    most_common = max(Counter(r["category"] for r in rows).values())
    assert right > most_common
    assert not {r["suggested_category"] for r in rows} & {"", "??", "spam ", "Recruiter"}


def test_correspondent_components_match_union_find(spark, archive):
    rows = spark.read.parquet(f"{archive}/mail_addresses.parquet").collect()
    messages = {(r["mailbox"], r["source_uid"]) for r in rows}
    to_counts = Counter()
    for key in {(r["mailbox"], r["source_uid"], r["email_address"].lower()) for r in rows if r["source_field"] == "to"}:
        to_counts[key[2]] += 1
    excluded = {a for a, n in to_counts.items() if n >= 0.1 * len(messages)}
    by_message = {}
    for r in rows:
        address = r["email_address"].lower()
        if address not in excluded:
            by_message.setdefault((r["mailbox"], r["source_uid"]), set()).add(address)
    nodes = sorted({a for group in by_message.values() for a in group})
    edges = [(a, b) for group in by_message.values() for a in group for b in group if a < b]
    want = _union_find(nodes, edges)
    got = {r["email_address"]: r["component"] for r in analytics.correspondent_components(spark, archive).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_senders_within_tolerance_on_archive(spark, data_dir, scale):
    from conftest import duck
    from mailyard.plans import reports

    root = f"{data_dir}/{scale}"
    exact_sql = "WITH " + reports.DATED_MESSAGES_CTE + """,
    a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field = 'from')
    SELECT CAST(date_trunc('month', m.sent_ts) AS DATE) AS month, count(DISTINCT a.email_address) AS n
    FROM a JOIN dated_messages m ON a.mailbox = m.mailbox AND a.source_uid = m.uid GROUP BY 1
    """
    exact = {r[0]: r[1] for r in duck(root, exact_sql)}
    approx = {r["month"]: r["approx_senders"] for r in analytics.approx_distinct_senders_per_month(spark, root).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantiles_within_rank_error_on_archive(spark, data_dir, scale):
    from conftest import duck

    root = f"{data_dir}/{scale}"
    lengths = {}
    for mailbox, n in duck(root, "SELECT mailbox, length(body) FROM (SELECT DISTINCT mailbox, uid, body FROM stored_messages)"):
        lengths.setdefault(mailbox, []).append(n)
    rows = analytics.approx_body_length_quantiles(spark, root).collect()
    assert {(r["mailbox"], r["p"]) for r in rows} == {(m, p) for m in lengths for p in analytics.QUANTILES}
    for r in rows:
        values = sorted(lengths[r["mailbox"]])
        n = len(values)
        below = sum(1 for v in values if v < r["length_at_p"])
        at_most = sum(1 for v in values if v <= r["length_at_p"])
        assert below - 0.01 * n <= r["p"] * n <= at_most + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_heavy_hitters_bounds_on_archive(spark, data_dir, scale):
    from conftest import duck

    root = f"{data_dir}/{scale}"
    exact = dict(duck(root, "SELECT host_name, count(*) FROM mail_addresses WHERE source_field = 'from' GROUP BY 1"))
    total = sum(exact.values())
    got = {r["host_name"]: r["est_rows"] for r in analytics.approx_top_sender_hosts(spark, root).collect()}
    assert {h for h, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[h] >= 0.005 * total and abs(got[h] - exact[h]) <= 0.005 * total for h in got)


def test_reply_threads_match_brute_force_on_archive(spark, sf001):
    import email.parser

    from mailyard import schemas

    def first_id(headers, name):
        value = next((v for k, v in headers.raw_items() if k.lower() == name), None)
        if value is None or "<" not in value:
            return None
        inside = value.split("<", 1)[1]
        return inside.split(">", 1)[0] if ">" in inside else None

    raw = spark.read.schema(schemas.RAW_MAIL).parquet(f"{sf001}/raw_mail.parquet").collect()
    ids, replies, nodes = {}, {}, set()
    for r in raw:
        key = (r["mailbox"].strip('"'), r["uid"])
        nodes.add(key)
        headers = email.parser.BytesParser().parsebytes(r["content"] or b"", headersonly=True)
        mid, irt = first_id(headers, "message-id"), first_id(headers, "in-reply-to")
        if mid:
            ids.setdefault(mid, set()).add(key)
        if irt:
            replies[key] = irt
    edges = [(key, other) for key, irt in replies.items() for other in ids.get(irt, ())]
    root = _union_find(sorted(nodes), edges)
    sizes = Counter(root.values())
    want = {k: (f"{root[k][0]}/{root[k][1]}", sizes[root[k]]) for k in nodes}
    got = {(r["mailbox"], r["uid"]): (r["thread_id"], r["thread_size"])
           for r in analytics.reply_threads(spark, sf001).collect()}
    assert got == want


def test_near_duplicates_on_archive_match_brute_force(spark, sf001):
    from itertools import combinations

    from conftest import duck

    sets = {}
    for mailbox, uid, body in duck(sf001, "SELECT DISTINCT mailbox, uid, body FROM stored_messages"):
        shingles = _shingles(body or "")
        if shingles:
            sets[(mailbox, uid)] = shingles
    # Pairs sharing at least one shingle, then the exact Jaccard index.
    owners = {}
    for key, shingles in sets.items():
        for s in shingles:
            owners.setdefault(s, []).append(key)
    candidates = {tuple(sorted(p)) for keys in owners.values() for p in combinations(sorted(set(keys)), 2)}
    truth = {p for p in candidates if len(sets[p[0]] & sets[p[1]]) / len(sets[p[0]] | sets[p[1]]) >= 0.8}
    got = {((r["mailbox_a"], r["uid_a"]), (r["mailbox_b"], r["uid_b"]))
           for r in analytics.near_duplicate_bodies(spark, sf001).collect()}
    assert got == truth
