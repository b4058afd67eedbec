"""Each job against the plain-Python model, on the smallest tables and on
the odd tables (nulls, repeated rows and keys)."""

import collections
import datetime
import itertools
import math

import pytest

import model as M
from mailstats.plans import archives, corpus, graph, recipients, review, streams, words


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows(items):
    return sorted((tuple(norm(v) for v in r) for r in items), key=repr)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_tables, odd_tables):
    return small_tables if request.param == "small" else odd_tables


@pytest.fixture(scope="module")
def msgs(tables):
    return M.messages(M.read(tables, "message_files"))


def test_build_messages(spark, tables, msgs):
    got = corpus.build_messages(spark, tables)
    assert rows_of(got.select("msg_id", "mailbox", "path", "text")) == rows(
        (m["msg_id"], m["mailbox"], m["path"], m["text"]) for m in msgs)


def test_rejected_files(spark, tables):
    files = M.read(tables, "message_files")
    newest = M.newest_per_path(files)
    expected = []
    for f in files:
        if newest[f["path"]]["file_id"] != f["file_id"]:
            reason = "superseded"
        elif not f["path"].endswith((".txt", ".eml")):
            reason = "extension"
        elif M.hidden(f["path"]):
            reason = "hidden"
        elif f["length"] == 0:
            reason = "empty"
        elif f["length"] > 100000:
            reason = "oversize"
        else:
            continue
        expected.append((f["file_id"], f["path"], f["length"], reason))
    assert rows_of(corpus.rejected_files(spark, tables)) == rows(expected)


def test_recipient_entries(spark, tables, msgs):
    expected = [(m["msg_id"], f, pos, e, ok) for m in msgs for f, pos, e, ok, _ in M.all_entries(m["text"])]
    assert rows_of(recipients.recipient_entries(spark, tables)) == rows(expected)


def test_scores_and_rankings(spark, tables, msgs):
    score, msgs_of = M.recipient_scores(msgs)
    assert rows_of(recipients.recipient_scores(spark, tables)) == rows(
        (a, s, len(msgs_of[a])) for a, s in score.items())
    assert rows_of(recipients.top_recipients(spark, tables)) == rows(M.top(score, 100))
    assert rows_of(corpus.corpus_report(spark, tables)) == rows(M.top(score, 100))
    assert recipients.distinct_recipients(spark, tables).first()[0] == len(score)
    assert recipients.approx_distinct_recipients(spark, tables).first()[0] == len(score)
    approx = recipients.approx_top_recipients(spark, tables).collect()
    assert [(r.position, r.address) for r in approx] == [(p, a) for p, a, _ in M.top(score, 100)]


def test_per_message_views(spark, tables, msgs):
    per_msg = collections.defaultdict(float)
    fields = collections.defaultdict(lambda: collections.Counter())
    n_to, n_cc, n_bad = collections.Counter(), collections.Counter(), collections.Counter()
    for m in msgs:
        for f, pos, e, ok, w in M.all_entries(m["text"]):
            if ok:
                a = e.replace(",", "")
                per_msg[(m["msg_id"], a)] += w
                fields[(m["msg_id"], a)][f] += 1
                (n_to if f == "to" else n_cc)[m["msg_id"]] += 1
            else:
                n_bad[m["msg_id"]] += 1
    assert rows_of(recipients.message_recipient_scores(spark, tables)) == rows(
        (k[0], k[1], v) for k, v in per_msg.items())
    assert rows_of(recipients.to_cc_overlap(spark, tables)) == rows(
        (k[0], k[1], c["to"], c["cc"]) for k, c in fields.items() if c["to"] and c["cc"])
    assert rows_of(recipients.recipients_per_message(spark, tables)) == rows(
        (m["msg_id"], n_to[m["msg_id"]], n_cc[m["msg_id"]], n_bad[m["msg_id"]]) for m in msgs)
    summary = {}
    for m in msgs:
        scores = {a: s for (mid, a), s in per_msg.items() if mid == m["msg_id"]}
        summary[m["msg_id"]] = (m["msg_id"], m["path"], M.message_word_length(m)[2], scores)
    assert rows_of(corpus.message_summary(spark, tables)) == rows(summary.values())


def test_address_reports(spark, tables, msgs):
    rows_all = [(m["msg_id"], m["mailbox"], f, a, w) for m in msgs for f, _, a, w in M.recipients(m["text"])]
    by_field = collections.defaultdict(collections.Counter)
    for _, _, f, a, _ in rows_all:
        by_field[a][f] += 1
    assert rows_of(recipients.cc_only_recipients(spark, tables)) == rows(
        (a, c["cc"]) for a, c in by_field.items() if c["cc"] and not c["to"])
    reach = collections.defaultdict(lambda: [set(), set(), 0.0])
    for mid, box, _, a, w in rows_all:
        reach[a][0].add(box)
        reach[a][1].add(mid)
        reach[a][2] += w
    assert rows_of(recipients.recipient_mailbox_reach(spark, tables)) == rows(
        (a, len(b), len(ms), s) for a, (b, ms, s) in reach.items())
    score, _ = M.recipient_scores(msgs)
    variants = collections.defaultdict(list)
    for a in score:
        variants[a.replace("<", "").replace(">", "").lower()].append(a)
    assert rows_of(recipients.address_variants(spark, tables)) == rows(
        (c, len(v), sorted(v, key=lambda x: x.encode()), sum(score[x] for x in v))
        for c, v in variants.items() if len(v) >= 2)
    bad = collections.defaultdict(lambda: [0, set()])
    for m in msgs:
        for f, _, e, ok, _ in M.all_entries(m["text"]):
            if not ok:
                bad[(f, e)][0] += 1
                bad[(f, e)][1].add(m["msg_id"])
    assert rows_of(recipients.invalid_recipient_entries(spark, tables)) == rows(
        (f, e, n, len(ms)) for (f, e), (n, ms) in bad.items())


def test_grouped_rankings(spark, tables, msgs):
    per_box = collections.defaultdict(lambda: collections.defaultdict(float))
    for m in msgs:
        for _, _, a, w in M.recipients(m["text"]):
            per_box[m["mailbox"]][a] += w
    expected = [(box, p, a, s) for box, sc in per_box.items() for p, a, s in M.top(sc, 10)]
    assert rows_of(recipients.top_recipients_by_mailbox(spark, tables)) == rows(expected)

    boxes = {b["folder"]: b for b in M.read(tables, "mailboxes")}
    per_dept = collections.defaultdict(lambda: collections.defaultdict(float))
    for m in msgs:
        if m["mailbox"] in boxes:
            d = boxes[m["mailbox"]]["department"]
            key = d.strip(" \t\n\x0b\f\r").lower() if d is not None else None
            for _, _, a, w in M.recipients(m["text"]):
                per_dept[key][a] += w
    expected = [(d, p, a, s) for d, sc in per_dept.items() for p, a, s in M.top(sc, 5)]
    assert rows_of(recipients.department_top_recipients(spark, tables)) == rows(expected)


def test_line_mode(spark, tables, msgs):
    score = collections.defaultdict(float)
    n_chars = n_tokens = 0
    ratios = []
    for m in msgs:
        lines = m["text"][:-1].split("\n") if m["text"].endswith("\n") else m["text"].split("\n")
        if m["text"] == "":
            lines = []
        c = t = 0
        for line in lines:
            for _, _, a, w in M.recipients(line):
                score[a] += w
            toks = M.tokens(M.body(line))
            c += sum(len(x) for x in toks)
            t += len(toks)
        n_chars += c
        n_tokens += t
        ratios.append(M.ratio(c, t) or 0.0)
    assert rows_of(recipients.top_recipients_line_mode(spark, tables)) == rows(M.top(score, 100))
    got = words.corpus_word_length_line_mode(spark, tables).first()
    assert (got.n_messages, got.n_chars, got.n_tokens) == (len(msgs), n_chars, n_tokens)
    assert got.pooled_word_length == pytest.approx(M.ratio(n_chars, n_tokens))
    assert got.mean_word_length == pytest.approx(sum(ratios) / len(ratios))


def test_bodies_and_tokens(spark, tables, msgs):
    assert rows_of(words.strip_headers(spark, tables)) == rows((m["msg_id"], M.body(m["text"])) for m in msgs)
    assert rows_of(words.strip_quoted_headers(spark, tables)) == rows(
        (m["msg_id"], M.stripped(m["text"])) for m in msgs)
    toks = [(m["msg_id"], i, t, len(t)) for m in msgs for i, t in enumerate(M.tokens(M.body(m["text"])))]
    assert rows_of(words.letter_tokens(spark, tables)) == rows(toks)
    ws = [(m["msg_id"], i, t) for m in msgs
          for i, t in enumerate(p for p in M.WS_RUN.split(M.body(m["text"])) if p)]
    assert rows_of(words.whitespace_tokens(spark, tables)) == rows(ws)
    lines = []
    for m in msgs:
        t = m["text"]
        if t:
            for i, line in enumerate((t[:-1] if t.endswith("\n") else t).split("\n")):
                lines.append((m["msg_id"], i, line))
    assert rows_of(words.scan_lines(spark, tables)) == rows(lines)


def test_token_reports(spark, tables, msgs):
    toks = [(m["msg_id"], t) for m in msgs for t in M.tokens(M.body(m["text"]))]
    counts = collections.Counter(t for _, t in toks)
    assert rows_of(words.word_char_totals(spark, tables)) == rows(
        (t, n, n * len(t)) for t, n in counts.items())
    lengths = collections.Counter(len(t) for _, t in toks)
    assert rows_of(words.word_length_histogram(spark, tables)) == rows(lengths.items())
    in_msgs = collections.defaultdict(set)
    for mid, t in toks:
        if t:
            in_msgs[t].add(mid)
    ranked = sorted(((t, n) for t, n in counts.items() if t), key=lambda x: (-x[1], x[0].encode()))[:1000]
    assert rows_of(words.word_frequencies(spark, tables)) == rows(
        (i + 1, t, n, len(in_msgs[t])) for i, (t, n) in enumerate(ranked))


def test_word_lengths(spark, tables, msgs):
    per = {m["msg_id"]: M.message_word_length(m) for m in msgs}
    assert rows_of(words.message_word_length(spark, tables)) == rows((k,) + v for k, v in per.items())
    n_chars = sum(v[0] for v in per.values())
    n_tokens = sum(v[1] for v in per.values())
    got = words.token_totals(spark, tables).first()
    assert (got.n_chars, got.n_tokens) == (n_chars, n_tokens)
    assert words.pooled_word_length(spark, tables).first()[0] == pytest.approx(M.ratio(n_chars, n_tokens))
    got = words.corpus_word_length(spark, tables).first()
    assert got.n_messages == len(msgs)
    assert got.mean_word_length == pytest.approx(sum((v[2] or 0.0) for v in per.values()) / len(per))
    kept = {k: [t for t in M.tokens(M.body(m["text"])) if M.WORD.fullmatch(t)]
            for k, m in ((m["msg_id"], m) for m in msgs)}
    kc = sum(sum(len(t) for t in v) for v in kept.values())
    kt = sum(len(v) for v in kept.values())
    got = words.words_only_word_length(spark, tables).first()
    assert (got.n_tokens, got.n_chars) == (kt, kc)
    mean = sum((M.ratio(sum(len(t) for t in v), len(v)) or 0.0) for v in kept.values()) / len(kept)
    assert got.mean_word_length == pytest.approx(mean)


def test_word_counts(spark, tables, msgs):
    assert rows_of(words.message_word_counts(spark, tables)) == rows(
        (m["msg_id"], M.word_count(m["text"])) for m in msgs)
    assert rows_of(words.hyphenated_word_counts(spark, tables)) == rows(
        (m["msg_id"], M.word_count(M.stripped(m["text"]), M.HYPHENATED)) for m in msgs)
    counts = {m["msg_id"]: M.word_count(M.stripped(m["text"])) for m in msgs}
    got = words.avg_words_per_message(spark, tables).first()
    assert (got.n_messages, got.n_words) == (len(msgs), sum(counts.values()))
    ranked = sorted(msgs, key=lambda m: (-counts[m["msg_id"]], m["msg_id"]))[:100]
    assert rows_of(words.longest_messages(spark, tables)) == rows(
        (i + 1, m["msg_id"], m["mailbox"], m["path"], counts[m["msg_id"]]) for i, m in enumerate(ranked))


def test_mailbox_reports(spark, tables, msgs):
    by_box = collections.defaultdict(list)
    for m in msgs:
        by_box[m["mailbox"]].append(m)
    assert rows_of(corpus.folder_message_counts(spark, tables)) == rows((b, len(v)) for b, v in by_box.items())
    share = []
    for b, ms in by_box.items():
        bc = sum(len(M.body(m["text"])) for m in ms)
        kc = sum(len(M.stripped(m["text"])) for m in ms)
        share.append((b, bc, kc, 1 - kc / bc if bc else None))
    assert rows_of(words.quoted_text_share(spark, tables)) == rows(share)
    profile = []
    for b in M.read(tables, "mailboxes"):
        ms = by_box.get(b["folder"], [])
        addrs = {a for m in ms for _, _, a, _ in M.recipients(m["text"])}
        c = sum(M.message_word_length(m)[0] for m in ms)
        t = sum(M.message_word_length(m)[1] for m in ms)
        profile.append((b["mailbox_id"], b["folder"], b["custodian"], b["department"], len(ms), len(addrs),
                        M.ratio(c, t)))
    assert rows_of(corpus.mailbox_profile(spark, tables)) == rows(profile)
    assert corpus.run_summary(spark, tables).first().n_messages == len(msgs)


def test_word_length_quantiles(spark, tables, msgs):
    by_box = collections.defaultdict(list)
    for m in msgs:
        r = M.message_word_length(m)[2]
        if r is not None:
            by_box[m["mailbox"]].append(r)
    got = {r.mailbox: r for r in words.word_length_quantiles(spark, tables).collect()}
    assert set(got) == set(by_box)
    for box, vals in by_box.items():
        vals.sort()
        n = len(vals)
        assert got[box].n_values == n
        for q, v in ((0.5, got[box].p50), (0.9, got[box].p90)):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(lo <= r <= max(hi, 1) for r in ranks)


def test_duplicates(spark, tables, msgs):
    groups = collections.defaultdict(list)
    for m in msgs:
        groups[m["text"]].append(m)
    expected = [(min(x["msg_id"] for x in g), len(g), len({x["mailbox"] for x in g}))
                for g in groups.values() if len(g) >= 2]
    assert rows_of(corpus.duplicate_messages(spark, tables)) == rows(expected)


def test_near_duplicates(spark, tables, msgs):
    sets = {}
    for m in msgs:
        s = {t.lower() for t in M.tokens(M.body(m["text"])) if t}
        if len(s) >= 5:
            sets[m["msg_id"]] = s
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            truth[(a, b)] = j
    got = {(r.msg_a, r.msg_b): r.similarity for r in review.near_duplicate_messages(spark, tables).collect()}
    high = [p for p, j in truth.items() if j >= 0.9]
    assert sum(p in got for p in high) >= 0.95 * len(high)
    for pair, sim in got.items():
        assert pair in truth and abs(sim - truth[pair]) <= 0.1


def test_graph(spark, tables, msgs):
    edges = collections.defaultdict(lambda: [0.0, set()])
    for m in msgs:
        s = M.sender(m["text"])
        if s is None:
            continue
        for _, _, a, w in M.recipients(m["text"]):
            edges[(s, a)][0] += w
            edges[(s, a)][1].add(m["msg_id"])
    assert rows_of(graph.sender_recipient_edges(spark, tables)) == rows(
        (s, a, w, len(ms)) for (s, a), (w, ms) in edges.items())

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, a in edges:
        ra, rb = find(s), find(a)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    comps = collections.defaultdict(list)
    for n in list(parent):
        comps[find(n)].append(n)
    expected = [(n, min(ns, key=str.encode), len(ns)) for ns in comps.values() for n in ns]
    assert rows_of(graph.recipient_components(spark, tables)) == rows(expected)

    import numpy as np

    nodes = sorted(parent, key=str.encode)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    W = np.zeros((n, n))
    for (s, a), (w, _) in edges.items():
        W[idx[s], idx[a]] += w
    out = W.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0, None] * W[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    got = {row.node: row.rank for row in graph.address_rank(spark, tables).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0)
    for node in nodes:
        assert got[node] == pytest.approx(r[idx[node]], rel=1e-6, abs=1e-12)


def test_co_recipient_pairs(spark, tables, msgs):
    counts = collections.Counter()
    for m in msgs:
        addrs = sorted({a for _, _, a, _ in M.recipients(m["text"])}, key=str.encode)
        counts.update(itertools.combinations(addrs, 2))
    assert rows_of(graph.co_recipient_pairs(spark, tables)) == rows(
        (a, b, n) for (a, b), n in counts.items() if n >= 2)


def test_sampling(spark, tables, msgs):
    by_box = collections.Counter(m["mailbox"] for m in msgs)
    got = corpus.sample_messages_by_mailbox(spark, tables).collect()
    picked = collections.Counter(r.mailbox for r in got)
    assert picked == {b: min(n, 50) for b, n in by_box.items()}
    ids = {m["msg_id"]: m["mailbox"] for m in msgs}
    assert all(ids[r.msg_id] == r.mailbox for r in got)
    again = corpus.sample_messages_by_mailbox(spark, tables).collect()
    assert sorted(r.msg_id for r in got) == sorted(r.msg_id for r in again)


def test_table_sources(spark, tables, msgs):
    feed = M.read(tables, "message_feed")
    assert rows_of(corpus.messages_from_table(spark, tables)) == rows(
        (f["delivery_id"], M.normalise(f["raw"])) for f in feed)
    files = M.read(tables, "message_files")
    versions = collections.defaultdict(list)
    for f in files:
        versions[f["path"]].append(f)
    expected = []
    for path, vs in versions.items():
        best = max(vs, key=lambda f: (f["modified"], f["file_id"]))
        expected.append((path, best["file_id"], best["modified"], best["length"], len(vs)))
    assert rows_of(corpus.upsert_message_versions(spark, tables)) == rows(expected)
    assert rows_of(corpus.resume_corpus_scan(spark, tables)) == rows(
        (m["msg_id"], m["mailbox"], m["path"], m["modified"], m["text"]) for m in msgs)


def test_scan_paths(spark, tables):
    files = M.read(tables, "message_files")
    folders = {f["path"].split("/")[0] + "/" for f in files if "/" in f["path"]}
    named = {f["path"] for f in files if "/" not in f["path"]}
    expected = []
    for f in M.newest_per_path(files).values():
        p = f["path"]
        by_folder = any(p.startswith(t) for t in folders) and M.eligible(p, f["length"])
        by_name = p in named and M.eligible(p, f["length"], any_case=True)
        if by_folder or by_name:
            expected.append((f["file_id"], M.mailbox(p), p, M.decode(f["content"])))
    assert rows_of(corpus.scan_paths(spark, tables)) == rows(expected)


def kept_feed(tables):
    best = {}
    for f in M.read(tables, "message_feed"):
        ident = ("k", f["message_key"]) if f["message_key"] is not None else ("d", f["delivery_id"])
        key = (f["received_at"], f["delivery_id"])
        if ident not in best or key < (best[ident]["received_at"], best[ident]["delivery_id"]):
            best[ident] = f
    return list(best.values())


def is_late(f):
    return f["sent_at"] is None or (f["received_at"] - f["sent_at"]).total_seconds() > 48 * 3600


def test_feed_jobs(spark, tables):
    kept = kept_feed(tables)
    assert rows_of(streams.feed_ingest(spark, tables)) == rows(
        (f["delivery_id"], f["mailbox"], f["message_key"], f["sent_at"], f["received_at"], M.normalise(f["raw"]))
        for f in kept)
    late = [(f["delivery_id"], f["mailbox"], f["sent_at"], f["received_at"],
             None if f["sent_at"] is None else math.floor((f["received_at"] - f["sent_at"]).total_seconds()))
            for f in kept if is_late(f)]
    assert rows_of(streams.late_deliveries(spark, tables)) == rows(late)
    score = collections.defaultdict(float)
    daily = collections.defaultdict(float)
    volume = collections.Counter()
    n_chars = n_tokens = 0
    ratios = []
    for f in kept:
        text = M.normalise(f["raw"])
        for _, _, a, w in M.recipients(text):
            score[a] += w
            if not is_late(f):
                daily[(f["sent_at"].date(), a)] += w
        volume[(f["mailbox"], f["received_at"].replace(minute=0, second=0, microsecond=0))] += 1
        c, t, r = M.message_word_length({"text": text})
        n_chars += c
        n_tokens += t
        ratios.append(r or 0.0)
    assert rows_of(streams.stream_top_recipients(spark, tables)) == rows(M.top(score, 100))
    assert rows_of(streams.stream_daily_recipient_scores(spark, tables)) == rows(
        (d, a, s) for (d, a), s in daily.items())
    assert rows_of(streams.stream_mailbox_volume(spark, tables)) == rows(
        (b, h, n) for (b, h), n in volume.items())
    got = streams.stream_word_length(spark, tables).first()
    assert (got.n_messages, got.n_chars, got.n_tokens) == (len(kept), n_chars, n_tokens)
    assert got.mean_word_length == pytest.approx(sum(ratios) / len(ratios))


def test_archives(spark, tables):
    import io
    import zipfile

    members, counts, score = [], [], collections.defaultdict(float)
    for a in M.read(tables, "mail_archives"):
        name = a["path"].rsplit("/", 1)[-1]
        if not name.endswith("_xml.zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(a["content"]))
            infos = [i for i in zf.infolist() if not i.is_dir()]
        except zipfile.BadZipFile:
            continue
        folder = name[:-4]
        ok = [i for i in infos if M.eligible(i.filename, i.file_size)]
        counts.append((a["archive_id"], folder, len(infos), len(ok)))
        for i in ok:
            text = M.decode(zf.read(i))
            members.append((a["archive_id"], folder, i.filename, text))
            for _, _, addr, w in M.recipients(text):
                score[addr] += w
    assert rows_of(archives.unpack_archives(spark, tables)) == rows(members)
    assert rows_of(archives.archive_member_counts(spark, tables)) == rows(counts)
    assert rows_of(archives.archive_top_recipients(spark, tables)) == rows(M.top(score, 100))


def test_classifier(spark, tables, msgs):
    scores = review.personal_mail_classifier(spark, tables).collect()
    assert sorted(r.msg_id for r in scores) == [m["msg_id"] for m in msgs]
    assert all(0.0 <= r.p_personal <= 1.0 and r.personal == (r.p_personal >= 0.5) for r in scores)
    share = review.personal_mail_share(spark, tables).collect()
    by_box = collections.Counter(m["mailbox"] for m in msgs)
    assert {r.mailbox: r.n_messages for r in share} == dict(by_box)


def test_components_on_a_long_chain(spark):
    from mailstats.operators import graph as G

    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(nodes[i + 1], nodes[i]) for i in range(119)] + [("x", "y"), ("lonely", "lonely")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in G.connected_components(df).collect()}
    want = {n: ("n000", 120) for n in nodes}
    want.update({"x": ("x", 2), "y": ("x", 2), "lonely": ("lonely", 1)})
    assert got == want


def test_senders_and_domains(spark, tables, msgs):
    sent = collections.Counter()
    reached = collections.defaultdict(set)
    for m in msgs:
        s = M.sender(m["text"])
        if s is None:
            continue
        sent[s] += 1
        for _, _, a, _ in M.recipients(m["text"]):
            reached[s].add(a)
    ranked = sorted(sent.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    assert rows_of(graph.top_senders(spark, tables)) == rows(
        (i + 1, s, n, len(reached[s])) for i, (s, n) in enumerate(ranked))

    import re

    dom = collections.defaultdict(lambda: [0.0, set(), set()])
    for m in msgs:
        for _, _, a, w in M.recipients(m["text"]):
            d = re.search(r"@([^>]*)>?$", a).group(1).lower()
            dom[d][0] += w
            dom[d][1].add(a)
            dom[d][2].add(m["msg_id"])
    assert rows_of(recipients.recipient_domains(spark, tables)) == rows(
        (d, s, len(a), len(ms)) for d, (s, a, ms) in dom.items())


def test_mailbox_activity_by_month(spark, tables, msgs):
    import re

    groups = collections.defaultdict(lambda: [0, set()])
    for m in msgs:
        month = None
        hit = re.search(r"(?:^|\n)Date: ([^\n]*)", m["text"])
        if hit:
            core = re.sub(r" \([^)]*\)$", "", re.sub(r"^[A-Za-z]+, ", "", hit.group(1)))
            try:
                ts = datetime.datetime.strptime(core, "%d %b %Y %H:%M:%S %z")
                utc = ts.astimezone(datetime.timezone.utc)
                month = datetime.date(utc.year, utc.month, 1)
            except ValueError:
                month = None
        g = groups[(m["mailbox"], month)]
        g[0] += 1
        g[1].update(a for _, _, a, _ in M.recipients(m["text"]))
    assert rows_of(corpus.mailbox_activity_by_month(spark, tables)) == rows(
        (b, mo, n, len(a)) for (b, mo), (n, a) in groups.items())


def test_distinct_estimate_within_bound(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    exact = recipients.distinct_recipients(spark, tables).first()[0]
    estimate = recipients.approx_distinct_recipients(spark, tables).first()[0]
    assert abs(estimate - exact) <= 0.03 * exact


def test_classifier_holdout_accuracy(spark, data_dir):
    from mailstats.operators import classify as K
    from mailstats.plans.tables import messages, read_table

    tables = f"{data_dir}/sf0.1"
    trained = K.train_personal_classifier(messages(spark, tables), read_table(spark, tables, "message_tags"))
    labelled = trained.n_holdout + trained.n_train
    assert trained.n_holdout >= 0.2 * labelled
    assert trained.holdout_accuracy >= 0.85


def test_reply_chains(spark, tables, msgs):
    import re

    banner = re.compile(r"--[^\n]*Original Message[^\n]*--")
    per_box = collections.defaultdict(list)
    for m in msgs:
        per_box[m["mailbox"]].append(sum(1 for line in M.body(m["text"]).split("\n") if banner.search(line)))
    assert rows_of(corpus.reply_chains(spark, tables)) == rows(
        (b, len(d), sum(1 for x in d if x), sum(1 for x in d if x) / len(d), max(d), sum(d))
        for b, d in per_box.items())
