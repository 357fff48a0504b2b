"""Plain-Python versions of the queries, row by row, used as test oracles.

They follow the documented definitions directly (json, csv and re modules),
sharing no code with the Spark implementation, and are only run on small
tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def naive(ts):
    """Instants as naive UTC datetimes, as Spark collects them in a UTC session."""
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def dedupe(table, key="request_id"):
    seen, out = set(), []
    for r in table:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


# ---- messages -------------------------------------------------------------

def decode(value):
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    try:
        doc = json.loads(text)
    except ValueError:
        return text
    if isinstance(doc, dict) and isinstance(doc.get("ticker"), str):
        return doc["ticker"]
    return text


def decoded_messages(data_dir):
    return [dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                 timestamp=naive(r["timestamp"]), ticker=decode(r["value"]))
            for r in rows(data_dir, "ticker_messages")]


def watchlist(data_dir):
    latest = {}
    for r in rows(data_dir, "watchlist_files"):
        k = (r["written_at"], r["file_id"])
        if r["path"] not in latest or k > latest[r["path"]][0]:
            latest[r["path"]] = (k, r["content"] or "")
    out = []
    for path, (_, content) in latest.items():
        n = 0
        for line in content.split("\n"):
            line = line.strip()
            if line:
                n += 1
                out.append(dict(path=path, line_no=n, ticker=line))
    return out


def watched_messages(data_dir):
    wl = {r["ticker"] for r in watchlist(data_dir)}
    return [m for m in decoded_messages(data_dir) if m["ticker"] is not None and m["ticker"] in wl]


# ---- news -----------------------------------------------------------------

def read_published(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{8}T[0-9]{6}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%dT%H%M%S")
    except ValueError:
        return None


def news_mentions(data_dir, strict=True):
    out = []
    for r in dedupe(rows(data_dir, "news_responses")):
        if r["status"] != 200:
            continue
        try:
            doc = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("feed"), list):
            continue
        stop = False
        for i, art in enumerate(doc["feed"], 1):
            pub = read_published(art.get("time_published")) if isinstance(art, dict) else None
            ments = art.get("ticker_sentiment") if isinstance(art, dict) else None
            if pub is None or not isinstance(ments, list):
                if strict:
                    break
                continue
            for j, m in enumerate(ments, 1):
                ok = (isinstance(m, dict) and isinstance(m.get("ticker"), str)
                      and isinstance(m.get("ticker_sentiment_label"), str))
                if not ok:
                    if strict:
                        stop = True
                        break
                    continue
                out.append(dict(request_id=r["request_id"], article=i, mention=j, ticker=m["ticker"],
                                timestamp=pub.date(), sentiment=m["ticker_sentiment_label"],
                                url=art.get("url") if isinstance(art.get("url"), str) else None,
                                fetched_at=naive(r["fetched_at"]),
                                relevance=m.get("relevance_score"), score=m.get("ticker_sentiment_score")))
            if stop:
                break
    return out


def news_lookup(data_dir):
    responses = defaultdict(list)
    for r in dedupe(rows(data_dir, "news_responses")):
        responses[r["ticker"]].append((naive(r["fetched_at"]), r["request_id"]))
    by_response = defaultdict(list)
    for m in news_mentions(data_dir):
        by_response[m["request_id"]].append(m)
    out = []
    for msg in watched_messages(data_dir):
        cands = [c for c in responses.get(msg["ticker"], []) if c[0] <= msg["timestamp"]]
        if not cands:
            continue
        rid = max(cands)[1]
        for m in by_response.get(rid, []):
            out.append(dict(topic=msg["topic"], partition=msg["partition"], offset=msg["offset"],
                            request_id=rid, article=m["article"], mention=m["mention"],
                            ticker=m["ticker"], timestamp=m["timestamp"], sentiment=m["sentiment"]))
    return out


# ---- price series ---------------------------------------------------------

def _dec(text):
    try:
        d = Decimal(text)
    except (InvalidOperation, TypeError):
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def _int(text):
    try:
        return int(text)
    except (ValueError, TypeError):
        return None


def read_bar(line, daily=True):
    cells = next(csv.reader([line]))
    if len(cells) != 6:
        return None
    if daily:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", cells[0]):
            return None
        try:
            ts = dt.date.fromisoformat(cells[0])
        except ValueError:
            return None
    else:
        try:
            ts = dt.datetime.strptime(cells[0], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", cells[0]):
            return None
    vals = [_dec(c) for c in cells[1:5]]
    vol = _int(cells[5])
    if any(v is None for v in vals) or vol is None:
        return None
    return dict(timestamp=ts, open=vals[0], high=vals[1], low=vals[2], close=vals[3], volume=vol)


def bar_lines(body):
    return [(i + 1, l) for i, l in enumerate(re.split(r"\r?\n", body)) if i > 0 and l != ""]


def daily_bars(data_dir):
    out = []
    for r in rows(data_dir, "daily_responses"):
        if r["status"] != 200 or r["body"] is None:
            continue
        for _, line in bar_lines(r["body"]):
            b = read_bar(line)
            if b:
                out.append(dict(request_id=r["request_id"], market=r["market"], run_date=r["run_date"],
                                ticker=r["ticker"], **b))
    return out


def intraday_bars(data_dir):
    out = []
    for r in dedupe(rows(data_dir, "intraday_responses")):
        if r["status"] != 200 or r["body"] is None:
            continue
        for _, line in bar_lines(r["body"]):
            b = read_bar(line, daily=False)
            if b:
                out.append(dict(request_id=r["request_id"], poll_id=r["poll_id"], ticker=r["ticker"], **b))
    return out


def poll_bars(data_dir):
    resp = dedupe(rows(data_dir, "intraday_responses"))
    void = {r["poll_id"] for r in resp if r["status"] != 200}
    return [dict(poll_id=b["poll_id"], ticker=b["ticker"], timestamp=b["timestamp"], open=b["open"],
                 high=b["high"], low=b["low"], close=b["close"], volume=b["volume"])
            for b in intraday_bars(data_dir) if b["poll_id"] not in void]


# ---- listing pages --------------------------------------------------------

class _Cells:
    """Collect code cells with a tiny tag scanner (tags and text only)."""

    TAG = re.compile(r"<(/?)([a-zA-Z0-9]+)([^>]*)>", re.S)
    CLASS = re.compile(r"""\sclass\s*=\s*(["'])(.*?)\1""", re.S | re.I)

    @classmethod
    def cells(cls, html):
        out, pos, inside, depth, text = [], 0, False, 0, []
        for m in cls.TAG.finditer(html):
            if inside:
                text.append(html[pos:m.start()])
            closing, tag, attrs = m.group(1), m.group(2).lower(), m.group(3)
            if tag == "div" and not closing:
                if inside:
                    depth += 1
                else:
                    c = cls.CLASS.search(" " + attrs)
                    if c and "company-code" in c.group(2).split():
                        inside, depth, text = True, 0, []
            elif tag == "div" and closing and inside:
                if depth == 0:
                    out.append(" ".join("".join(" " + t + " " for t in text).split()))
                    inside = False
                else:
                    depth -= 1
            pos = m.end()
        return out


def listing_cells(data_dir):
    out = []
    for p in rows(data_dir, "listing_pages"):
        if p["status"] != 200 or p["html"] is None:
            continue
        for i, text in enumerate(_Cells.cells(p["html"]), 1):
            toks = text.split()
            out.append(dict(page_id=p["page_id"], market=p["market"], run_date=p["run_date"],
                            fetched_at=p["fetched_at"], position=i,
                            ticker=toks[1] if len(toks) >= 2 else None))
    return out


def ticker_lists(data_dir, n=50):
    cells = listing_cells(data_dir)
    best = {}
    for c in cells:
        k = (c["market"], c["run_date"])
        cand = (c["fetched_at"], c["page_id"])
        if k not in best or cand > best[k]:
            best[k] = cand
    chosen = {v[1] for v in best.values()}
    return [dict(market=c["market"], run_date=c["run_date"], rank=c["position"], ticker=c["ticker"])
            for c in cells if c["page_id"] in chosen and c["position"] <= n and c["ticker"] is not None]


# ---- movers ---------------------------------------------------------------

CATEGORIES = ["top_gainers", "top_losers", "most_actively_traded"]


def movers(data_dir):
    out = []
    for r in rows(data_dir, "movers_responses"):
        if r["status"] != 200:
            continue
        try:
            doc = json.loads(r["body"])
        except (ValueError, TypeError):
            continue
        if not isinstance(doc, dict) or not all(isinstance(doc.get(c), list) for c in CATEGORIES):
            continue
        for c in CATEGORIES:
            for i, item in enumerate(doc[c], 1):
                item = item if isinstance(item, dict) else {}
                pct = item.get("change_percentage")
                out.append(dict(request_id=r["request_id"], market=r["market"], run_date=r["run_date"],
                                category=c, rank=i, ticker=item.get("ticker"),
                                price=_dec(item.get("price")), change_amount=_dec(item.get("change_amount")),
                                change_percentage=_dec(pct[:-1]) if isinstance(pct, str) else None,
                                volume=_int(item.get("volume"))))
    return out


def bag(records, cols):
    return Counter(tuple(r[c] for c in cols) for r in records)


# ---- analytics ------------------------------------------------------------

def merged_history(data_dir):
    reqs = {r["request_id"]: r for r in rows(data_dir, "daily_responses")}
    best = {}
    for b in daily_bars(data_dir):
        r = reqs[b["request_id"]]
        k = (b["ticker"], b["timestamp"])
        order = (b["run_date"], naive(r["requested_at"]), b["request_id"])
        if k not in best or order > best[k][0]:
            best[k] = (order, b)
    return [b for _, b in best.values()]


def returns(data_dir):
    by = defaultdict(list)
    for b in merged_history(data_dir):
        by[b["ticker"]].append(b)
    out = []
    for t, bs in by.items():
        bs.sort(key=lambda b: b["timestamp"])
        for prev, cur in zip(bs, bs[1:]):
            ret = None if prev["close"] == 0 else float(cur["close"]) / float(prev["close"]) - 1
            out.append(dict(ticker=t, timestamp=cur["timestamp"], close=cur["close"],
                            prev_close=prev["close"], ret=ret))
    return out


def sma20(data_dir):
    by = defaultdict(list)
    for b in merged_history(data_dir):
        by[b["ticker"]].append(b)
    out = []
    for t, bs in by.items():
        bs.sort(key=lambda b: b["timestamp"])
        for i in range(19, len(bs)):
            out.append(dict(ticker=t, timestamp=bs[i]["timestamp"],
                            sma20=sum(float(b["close"]) for b in bs[i - 19:i + 1]) / 20))
    return out


def late_messages(data_dir, lateness=600):
    by = defaultdict(list)
    for r in rows(data_dir, "ticker_messages"):
        by[(r["topic"], r["partition"])].append(r)
    out = []
    for (topic, part), ms in by.items():
        ms.sort(key=lambda r: r["offset"])
        mx = None
        for r in ms:
            ts = naive(r["timestamp"])
            if mx is not None and ts < mx - dt.timedelta(seconds=lateness):
                out.append(dict(topic=topic, partition=part, offset=r["offset"], timestamp=ts,
                                max_before=mx, lag_seconds=(mx - ts).total_seconds()))
            mx = ts if mx is None else max(mx, ts)
    return out


def sessions(data_dir, gap=1800):
    by = defaultdict(list)
    for r in rows(data_dir, "ticker_messages"):
        if r["key"] is not None:
            by[r["key"].decode("utf-8", "replace")].append(
                (naive(r["timestamp"]), r["partition"], r["offset"], decode(r["value"])))
    out = []
    for client, ms in by.items():
        ms.sort(key=lambda x: x[:3])
        cur = None
        for m in ms:
            if cur is None or (m[0] - cur["session_end"]).total_seconds() > gap:
                if cur:
                    out.append(cur)
                cur = dict(client=client, session_start=m[0], session_end=m[0], messages=0, t=set())
            cur["session_end"] = m[0]
            cur["messages"] += 1
            if m[3] is not None:
                cur["t"].add(m[3])
        out.append(cur)
    for s in out:
        s["tickers"] = len(s.pop("t"))
    return out


def news_deduped(data_dir):
    best = {}
    for m in news_mentions(data_dir):
        if m["url"] is None:
            continue
        k = (m["url"], m["ticker"])
        order = (m["fetched_at"], m["request_id"], -m["article"], -m["mention"])
        if k not in best or order > best[k][0]:
            best[k] = (order, m)
    return [m for _, m in best.values()]


def comention_pairs(data_dir):
    per_url = defaultdict(set)
    for m in news_deduped(data_dir):
        per_url[m["url"]].add(m["ticker"])
    pairs = Counter()
    for ts in per_url.values():
        for a in ts:
            for b in ts:
                if a.encode() < b.encode():
                    pairs[(a, b)] += 1
    return [dict(ticker_a=a, ticker_b=b, articles=n) for (a, b), n in pairs.items()]


def components(data_dir):
    adj = defaultdict(set)
    for p in comention_pairs(data_dir):
        adj[p["ticker_a"]].add(p["ticker_b"])
        adj[p["ticker_b"]].add(p["ticker_a"])
    out, seen = [], set()
    for start in adj:
        if start in seen:
            continue
        comp, stack = set(), [start]
        while stack:
            v = stack.pop()
            if v in comp:
                continue
            comp.add(v)
            stack.extend(adj[v] - comp)
        seen |= comp
        low = min(comp, key=lambda s: s.encode())
        out += [dict(ticker=v, component=low, size=len(comp)) for v in comp]
    return out


def final_bars(data_dir, first=False):
    best = {}
    for b in poll_bars(data_dir):
        k = (b["ticker"], b["timestamp"])
        if k not in best:
            best[k] = b
        elif (b["poll_id"] < best[k]["poll_id"]) if first else (b["poll_id"] > best[k]["poll_id"]):
            best[k] = b
    return list(best.values())


def coverage(data_dir):
    per_resp = Counter(m["request_id"] for m in news_mentions(data_dir))
    lookup = news_lookup(data_dir)
    by_msg = Counter((r["topic"], r["partition"], r["offset"]) for r in lookup)
    tickers = {r["ticker"] for r in watchlist(data_dir)}
    out = {t: dict(ticker=t, messages=0, answered=0, mentions=0) for t in tickers}
    for m in watched_messages(data_dir):
        n = by_msg.get((m["topic"], m["partition"], m["offset"]), 0)
        o = out[m["ticker"]]
        o["messages"] += 1
        o["answered"] += 1 if n else 0
        o["mentions"] += n
    del per_resp
    return list(out.values())


def intraday_summaries(data_dir):
    fin = final_bars(data_dir)
    vwap = defaultdict(lambda: [0, 0, Decimal(0)])
    buckets = defaultdict(list)
    latest = {}
    days = defaultdict(set)
    have = set()
    for b in fin:
        k = (b["ticker"], b["timestamp"].date())
        v = vwap[k]
        v[0] += 1
        v[1] += b["volume"]
        v[2] += b["close"] * b["volume"]
        start = b["timestamp"].replace(minute=b["timestamp"].minute - b["timestamp"].minute % 5, second=0)
        buckets[(b["ticker"], start)].append(b)
        if b["ticker"] not in latest or b["timestamp"] > latest[b["ticker"]]["timestamp"]:
            latest[b["ticker"]] = b
        days[b["ticker"]].add(b["timestamp"].date())
        have.add((b["ticker"], b["timestamp"]))
    out = {}
    out["vwap"] = [dict(ticker=t, session_date=d, bars=v[0], volume=v[1],
                        vwap=float(v[2]) / v[1] if v[1] else None) for (t, d), v in vwap.items()]
    res = []
    for (t, s), bs in buckets.items():
        bs.sort(key=lambda b: b["timestamp"])
        res.append(dict(ticker=t, bucket=s, open=bs[0]["open"], high=max(b["high"] for b in bs),
                        low=min(b["low"] for b in bs), close=bs[-1]["close"],
                        volume=sum(b["volume"] for b in bs), bars=len(bs)))
    out["resample"] = res
    out["latest"] = [dict(ticker=t, timestamp=b["timestamp"], close=b["close"], volume=b["volume"],
                          poll_id=b["poll_id"]) for t, b in latest.items()]
    miss = []
    for t, ds in days.items():
        for d in ds:
            start = dt.datetime.combine(d, dt.time(9, 31))
            for k in range(390):
                ts = start + dt.timedelta(minutes=k)
                if (t, ts) not in have:
                    miss.append(dict(ticker=t, timestamp=ts))
    out["missing"] = miss
    return out


def rank_history(data_dir):
    lists = ticker_lists(data_dir, n=10**9)
    ranks = {}
    for r in lists:
        k = (r["market"], r["run_date"], r["ticker"])
        ranks[k] = min(ranks.get(k, 10**9), r["rank"])
    cells = listing_cells(data_dir)
    best = {}
    for c in cells:
        k = (c["market"], c["run_date"])
        if k not in best or (c["fetched_at"], c["page_id"]) > best[k]:
            best[k] = (c["fetched_at"], c["page_id"])
    dates = defaultdict(list)
    for m, d in best:
        dates[m].append(d)
    prev = {}
    for m, ds in dates.items():
        ds.sort()
        for a, b in zip(ds, ds[1:]):
            prev[(m, b)] = a
    out = []
    for (m, d, t), r in ranks.items():
        p = prev.get((m, d))
        pr = ranks.get((m, p, t)) if p else None
        out.append(dict(market=m, run_date=d, ticker=t, rank=r, prev_rank=pr,
                        change=None if pr is None else pr - r))
    return out


def churn(data_dir):
    sets = defaultdict(set)
    for r in ticker_lists(data_dir):
        sets[(r["market"], r["run_date"])].add(r["ticker"])
    by_market = defaultdict(list)
    for m, d in sets:
        by_market[m].append(d)
    out = []
    for m, ds in by_market.items():
        ds.sort()
        for a, b in zip(ds, ds[1:]):
            for t in sets[(m, b)] - sets[(m, a)]:
                out.append(dict(market=m, run_date=b, ticker=t, change="added"))
            for t in sets[(m, a)] - sets[(m, b)]:
                out.append(dict(market=m, run_date=b, ticker=t, change="removed"))
    return out


def listed_bars(data_dir):
    latest = {}
    for r in rows(data_dir, "daily_responses"):
        if r["status"] != 200:
            continue
        k = (r["market"], r["run_date"], r["ticker"])
        if k not in latest or (r["requested_at"], r["request_id"]) > (latest[k]["requested_at"], latest[k]["request_id"]):
            latest[k] = r
    chosen = {r["request_id"] for r in latest.values()}
    by_key = defaultdict(list)
    for b in daily_bars(data_dir):
        if b["request_id"] in chosen:
            by_key[(b["market"], b["run_date"], b["ticker"])].append(b)
    out = []
    for e in ticker_lists(data_dir):
        for b in by_key.get((e["market"], e["run_date"], e["ticker"]), []):
            out.append(dict(b))
    return out


def recomputed_movers(data_dir):
    groups = defaultdict(set)
    for b in listed_bars(data_dir):
        groups[(b["market"], b["run_date"])].add(
            (b["ticker"], b["timestamp"], b["open"], b["close"], b["volume"]))
    out = []
    for (m, d), bs in groups.items():
        top = max(b[1] for b in bs)
        rowsd = []
        for t, ts, o, c, v in bs:
            if ts != top:
                continue
            oc, cc = int((o * 100).to_integral_value(rounding="ROUND_FLOOR")), int(
                (c * 100).to_integral_value(rounding="ROUND_FLOOR"))
            if oc <= 0:
                continue
            num = (cc - oc) * 10000
            bp = abs(num) // oc * (1 if num >= 0 else -1)
            rowsd.append((t, bp, v))
        orders = {"top_gainers": lambda r: (-r[1], r[0].encode()), "top_losers": lambda r: (r[1], r[0].encode()),
                  "most_actively_traded": lambda r: (-r[2], r[0].encode())}
        for cat, key in orders.items():
            for i, (t, bp, v) in enumerate(sorted(rowsd, key=key)[:20], 1):
                out.append(dict(market=m, run_date=d, category=cat, rank=i, ticker=t, bp=bp,
                                change_percentage=(Decimal(bp) / 100).quantize(Decimal("0.01")), volume=v))
    return out


def validation(data_dir):
    out = []
    for b in daily_bars(data_dir):
        o, h, l, c, v = b["open"], b["high"], b["low"], b["close"], b["volume"]
        if min(o, h, l, c) < 0 or v < 0:
            reason = "negative"
        elif o == 0 and v > 0:
            reason = "halt"
        elif o > 0 and l > min(o, c):
            reason = "low_above"
        elif o > 0 and h < max(o, c):
            reason = "high_below"
        else:
            continue
        out.append(dict(request_id=b["request_id"], timestamp=b["timestamp"], reason=reason))
    return out


def rejected(data_dir):
    out = []
    for name, daily, src in (("daily_responses", True, "daily"), ("intraday_responses", False, "intraday")):
        for r in dedupe(rows(data_dir, name)):
            if r["status"] != 200 or r["body"] is None:
                continue
            for n, line in bar_lines(r["body"]):
                if read_bar(line, daily) is None:
                    out.append(dict(source=src, request_id=r["request_id"], line_no=n, line=line))
    return out


def score_daily(data_dir):
    best = {}
    for m in news_mentions(data_dir, strict=False):
        if m["url"] is None:
            continue
        k = (m["url"], m["ticker"])
        order = (m["fetched_at"], m["request_id"], -m["article"], -m["mention"])
        if k not in best or order > best[k][0]:
            best[k] = (order, m)
    acc = defaultdict(lambda: [0, 0.0, 0.0])
    for _, m in best.values():
        try:
            rel, sc = float(m["relevance"]), float(m["score"])
        except (TypeError, ValueError):
            continue
        if not rel > 0:
            continue
        a = acc[(m["ticker"], m["timestamp"])]
        a[0] += 1
        a[1] += rel * sc
        a[2] += rel
    return [dict(ticker=t, timestamp=d, mentions=a[0], score=a[1] / a[2]) for (t, d), a in acc.items()]
