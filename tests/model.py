"""A brute-force, single-process model of the stored tables and answers.

It reads the raw Parquet inputs with pyarrow and follows the definitions
literally (Python loops, ``json``, ``re``), sharing no code with the Spark
jobs, so the two can be compared row by row on small inputs.
"""

from __future__ import annotations

import datetime as dt
import html as htmllib
import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow.parquet as pq

LISTING = "https://wiki.example.org/wiki/List_of_federal_district_courts"
CUTOFF = dt.datetime(2018, 11, 15, tzinfo=dt.timezone.utc)


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def like(value: str | None, pattern: str | None) -> bool:
    """SQL LIKE without escape: ASCII case folding, % any run, _ any char."""
    if value is None or pattern is None:
        return False
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, value, re.ASCII | re.IGNORECASE | re.DOTALL) is not None


def contains(body: str | None, word: str) -> bool:
    return like(body, "%" + word + "%")


def state_from_court(name: str | None) -> str | None:
    if name is None:
        return None
    t = name.split()
    if not t:
        return None
    if t[-1] == "Columbia":
        return "District of Columbia"
    if len(t) < 2:
        return None
    if t[-2] != "of":
        return t[-2] + " " + t[-1]
    return t[-1]


def to_int(raw: str | None, bits: int = 32) -> int | None:
    if raw is None or re.fullmatch(r"[+-]?[0-9]+", raw) is None:
        return None
    v = int(raw)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def load_states(data_dir: str) -> list[dict]:
    return [
        {
            "state_id": to_int(r["id"], 64),
            "state_name": r["name"],
            "state_abbr": r["abbreviation"],
            "assoc_press": r["assoc_press"],
            "census_region": r["census_region_name"],
            "census_division": r["census_division_name"],
            "circuit": r["circuit_court"],
        }
        for r in rows(data_dir, "state_sheet")
    ]


def _cell_text(fragment: str) -> str:
    return htmllib.unescape(re.sub(r"<[^>]*>", "", fragment)).strip()


def extract_courts(data_dir: str) -> list[dict]:
    pages = [p for p in rows(data_dir, "court_pages") if p["url"] == LISTING]
    page = min(pages, key=lambda p: (p["fetched_at"], p["page_id"]))
    m = re.search(r"<table[^>]*class=\"wikitable sortable\"[^>]*>(.*?)</table>", page["html"], re.S)
    trs = re.split(r"<tr[^>]*>", m.group(1))[1:]
    out = []
    for pos, tr in enumerate(trs[1:], start=1):
        cells = [_cell_text(c) for c in re.findall(r"<td[^>]*>(.*?)</td>", tr, re.S)]

        def get(i: int, cells=cells):
            return cells[i] if i < len(cells) else None

        out.append(
            {
                "row_pos": pos,
                "court_name": get(0),
                "citation": get(1),
                "appeals": get(2),
                "established_raw": get(3),
                "num_judges_raw": get(4),
                "derived_state": state_from_court(get(0)),
            }
        )
    return out


def load_courts(data_dir: str, states: list[dict]) -> list[dict]:
    dc = [s["state_id"] for s in states if s["state_abbr"] == "DC" and s["state_id"] is not None]
    out = []
    for c in extract_courts(data_dir):
        ids = [s["state_id"] for s in states if s["state_id"] is not None and like(s["state_name"], c["derived_state"])]
        sid = min(ids) if ids else None
        if c["court_name"] is not None and c["court_name"].lower() == "district of columbia":
            sid = min(dc) if dc else None
        ap = c["appeals"]
        out.append(
            {
                "court_id": c["row_pos"],
                "state_id": sid,
                "court_name": c["court_name"],
                "citation": c["citation"],
                "circuit": None if ap is None else ap.strip("abcdefghijklmnopqrstuvwxyz"),
                "established": to_int(c["established_raw"]),
                "num_judges": to_int(c["num_judges_raw"]),
                "established_raw": c["established_raw"],
                "num_judges_raw": c["num_judges_raw"],
            }
        )
    return out


def body_reason(body: str | None) -> str | None:
    if body is None:
        return "null_body"
    try:
        d = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(d, dict) or not isinstance(d.get("results"), list):
        return "no_results"
    return None


def kept_pages(responses: list[dict]) -> list[dict]:
    best: dict[str, dict] = {}
    for r in responses:
        if r["url"] not in best or r["fetch_seq"] < best[r["url"]]["fetch_seq"]:
            best[r["url"]] = r
    return sorted(best.values(), key=lambda r: r["fetch_seq"])


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict) or d.get(p) is None:
            return None
        d = d[p]
    return d


def flatten(responses: list[dict]) -> list[dict]:
    out = []
    for page in kept_pages(responses):
        if body_reason(page["body"]) is not None:
            continue
        for pos, c in enumerate(json.loads(page["body"])["results"]):
            ops = _get(c, "casebody", "data", "opinions")
            out.append(
                {
                    "fetch_seq": page["fetch_seq"],
                    "result_pos": pos,
                    "jurisdiction": page["jurisdiction"],
                    "source_id": _get(c, "id"),
                    "case_name": _get(c, "name"),
                    "case_name_abbr": _get(c, "name_abbreviation"),
                    "decision_date": _get(c, "decision_date"),
                    "court_abbr": _get(c, "court", "name_abbreviation"),
                    "case_body": _joined(None if ops is None else [_get(o, "text") for o in ops]),
                }
            )
    return out


def _joined(texts: list | None) -> str | None:
    return None if texts is None or None in texts else "".join(texts)


def window(flat: list[dict], jurisdiction="us", date_min="2016-01-01") -> list[dict]:
    return [
        r for r in flat
        if r["jurisdiction"] == jurisdiction and r["decision_date"] is not None and r["decision_date"] >= date_min
    ]


def load_cases(responses: list[dict], courts: list[dict], first_id: int = 1) -> list[dict]:
    rows_ = sorted(window(flatten(responses)), key=lambda r: (r["fetch_seq"], r["result_pos"]))
    out = []
    for i, r in enumerate(rows_):
        ids = [c["court_id"] for c in courts if like(c["citation"], r["court_abbr"])]
        out.append(
            {
                "case_id": first_id + i,
                "case_name": r["case_name"],
                "case_name_abbr": r["case_name_abbr"],
                "decision_date": r["decision_date"],
                "court_id": min(ids) if ids else None,
                "case_body": r["case_body"],
            }
        )
    return out


@dataclass
class Model:
    states: list[dict]
    courts: list[dict]
    cases: list[dict]
    responses: list[dict] = field(default_factory=list)

    @classmethod
    def build(cls, data_dir: str) -> "Model":
        states = load_states(data_dir)
        courts = load_courts(data_dir, states)
        responses = rows(data_dir, "responses")
        return cls(states, courts, load_cases(responses, courts), responses)

    def located(self) -> list[tuple[dict, dict, dict]]:
        courts = {c["court_id"]: c for c in self.courts}
        states = {}
        for s in self.states:
            if s["state_id"] is not None:
                states.setdefault(s["state_id"], s)
        out = []
        for case in self.cases:
            court = courts.get(case["court_id"])
            if court is None or court["state_id"] not in states:
                continue
            out.append((case, court, states[court["state_id"]]))
        return out

    def abbr_name(self) -> dict[str, str]:
        best = {}
        for s in self.states:
            if s["state_id"] is None:
                continue
            if s["state_abbr"] not in best or s["state_id"] < best[s["state_abbr"]][0]:
                best[s["state_abbr"]] = (s["state_id"], s["state_name"])
        return {k: v[1] for k, v in best.items()}

    def cases_by_state(self) -> list[tuple]:
        n = Counter(st["state_abbr"] for _, _, st in self.located())
        total = sum(n.values())
        names = self.abbr_name()
        return [(a, names[a], k, k / total) for a, k in n.items()]

    def match_rate_by_state(self, word: str) -> list[tuple]:
        n, m = Counter(), Counter()
        for case, _, st in self.located():
            n[st["state_abbr"]] += 1
            m[st["state_abbr"]] += contains(case["case_body"], word)
        return [(a, m[a] / n[a]) for a in n]

    def cases_matching(self, word: str) -> list[tuple]:
        hits = sorted(
            ((st["state_abbr"], case["case_id"], st, case, court) for case, court, st in self.located()
             if contains(case["case_body"], word)),
            key=lambda t: (t[0], t[1]),
        )
        names = self.abbr_name()
        return [
            (i + 1, cid, a, names[a], case["case_name"], case["case_name_abbr"], court["court_name"], court["citation"])
            for i, (a, cid, st, case, court) in enumerate(hits)
        ]

    def tokens_by_date(self) -> list[tuple]:
        n, t = Counter(), Counter()
        for c in self.cases:
            n[c["decision_date"]] += 1
            t[c["decision_date"]] += len((c["case_body"] or "").split())
        return [(d, n[d], t[d]) for d in n]

    def word_frequency(self, words: list[str]) -> list[tuple]:
        toks: dict = defaultdict(list)
        for c in self.cases:
            toks[c["decision_date"]] += (c["case_body"] or "").split()
        out = []
        for pos, w in enumerate(words):
            for d, ts in toks.items():
                out.append((pos, w, d, (sum(1 for x in ts if x == w) / len(ts)) if ts else None))
        return out

    def date_axis(self) -> list[tuple]:
        first = {}
        for c in self.cases:
            d = c["decision_date"]
            first[d] = min(first.get(d, c["case_id"]), c["case_id"])
        order = sorted(first.items(), key=lambda kv: kv[1])
        return [(d, fid, i + 1) for i, (d, fid) in enumerate(order)]


# Further answers of the model --------------------------------------------------


def ratio(k, n):
    return k / n if n else None


def _shares(counter: Counter) -> dict:
    total = sum(counter.values())
    return {k: v / total for k, v in counter.items()}


def cases_by(m: Model, key) -> list[tuple]:
    c = Counter(key(case, court, st) for case, court, st in m.located())
    sh = _shares(c)
    return [(*(k if isinstance(k, tuple) else (k,)), v, sh[k]) for k, v in c.items()]


def cases_by_court(m: Model) -> list[tuple]:
    info = {}
    c = Counter()
    for case, court, st in m.located():
        c[court["court_id"]] += 1
        info[court["court_id"]] = (court["court_name"], court["citation"], st["state_abbr"])
    sh = _shares(c)
    return [(cid, *info[cid], n, sh[cid]) for cid, n in c.items()]


def match_by(m: Model, key, word: str) -> list[tuple]:
    n, k = Counter(), Counter()
    for case, court, st in m.located():
        g = key(case, court, st)
        n[g] += 1
        k[g] += contains(case["case_body"], word)
    return [(g, n[g], k[g], k[g] / n[g]) for g in n]


def match_count_by_date(m: Model, word: str) -> list[tuple]:
    n, k = Counter(), Counter()
    for case in m.cases:
        n[case["decision_date"]] += 1
        k[case["decision_date"]] += contains(case["case_body"], word)
    return [(d, n[d], k[d], k[d] / n[d]) for d in n]


def match_rates_for_words(m: Model, words: list[str]) -> list[tuple]:
    out = []
    for w in dict.fromkeys(words):
        out += [(w, a, r) for a, r in m.match_rate_by_state(w)]
    return out


def case_table(m: Model, word: str) -> list[tuple]:
    def lab(a, b):
        return None if a is None or b is None else f"{a} ({b})"

    return [(p, cid, cn, ca, lab(court, cit), lab(sn, sa)) for p, cid, sa, sn, cn, ca, court, cit in m.cases_matching(word)]


def state_rate_map(m: Model, word: str) -> list[tuple]:
    n, k = Counter(), Counter()
    for case, court, st in m.located():
        n[st["state_abbr"]] += 1
        k[st["state_abbr"]] += contains(case["case_body"], word)
    return [(a, round(k[a] / n[a], 2)) for a in n]


def states_without_cases(m: Model) -> list[tuple]:
    have = {st["state_abbr"] for _, _, st in m.located()}
    per = Counter(c["state_id"] for c in m.courts if c["state_id"] is not None)
    return [(s["state_id"], s["state_abbr"], s["state_name"], per.get(s["state_id"], 0))
            for s in m.states if s["state_abbr"] not in have]


def token_counts_by_date(m: Model) -> list[tuple]:
    per: dict = defaultdict(Counter)
    tot = Counter()
    for c in m.cases:
        t = (c["case_body"] or "").split()
        per[c["decision_date"]].update(t)
        tot[c["decision_date"]] += len(t)
    return [(d, tok, n, n / tot[d]) for d, cnt in per.items() for tok, n in cnt.items()]


def top_words_by_date(m: Model, k: int = 10) -> list[tuple]:
    by: dict = defaultdict(list)
    for d, tok, n, f in token_counts_by_date(m):
        by[d].append((tok, n, f))
    out = []
    for d, lst in by.items():
        lst.sort(key=lambda x: (-x[1], x[0]))
        out += [(d, i + 1, tok, n, f) for i, (tok, n, f) in enumerate(lst[:k])]
    return out


def vocabulary_by_date(m: Model) -> list[tuple]:
    per: dict = defaultdict(set)
    tot = Counter()
    for c in m.cases:
        t = (c["case_body"] or "").split()
        per[c["decision_date"]].update(t)
        tot[c["decision_date"]] += len(t)
    return [(d, len(per[d]), tot[d]) for d in tot]


def case_token_counts(m: Model) -> list[tuple]:
    return [(c["case_id"], len((c["case_body"] or "").split()), None if c["case_body"] is None else len(c["case_body"]))
            for c in m.cases]


def word_frequency_by_state(m: Model, words: list[str]) -> list[tuple]:
    toks: dict = defaultdict(list)
    for case, _, st in m.located():
        toks[st["state_abbr"]] += (case["case_body"] or "").split()
    return [(p, w, a, ratio(sum(1 for x in ts if x == w), len(ts))) for p, w in enumerate(words) for a, ts in toks.items()]


def cases_matching_all(m: Model, words: list[str]) -> list[tuple]:
    names = m.abbr_name()
    hits = sorted(((st["state_abbr"], case["case_id"], case, court) for case, court, st in m.located()
                   if all(contains(case["case_body"], w) for w in words)), key=lambda t: (t[0], t[1]))
    return [(i + 1, cid, a, names[a], case["case_name"], case["case_name_abbr"], court["court_name"], court["citation"])
            for i, (a, cid, case, court) in enumerate(hits)]


def courts_without_state(m: Model) -> list[tuple]:
    return [(c["court_id"], c["court_name"], c["citation"], state_from_court(c["court_name"]))
            for c in m.courts if c["state_id"] is None]


def unresolved_case_courts(m: Model) -> list[tuple]:
    c = Counter()
    for r in window(flatten(m.responses)):
        if not any(like(ct["citation"], r["court_abbr"]) for ct in m.courts):
            c[r["court_abbr"]] += 1
    return list(c.items())


def shared_citations(m: Model) -> list[tuple]:
    groups: dict = defaultdict(list)
    for c in m.courts:
        key = None if c["citation"] is None else c["citation"].translate(str.maketrans(
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        groups[key].append(c)
    out = []
    for g in groups.values():
        if len(g) >= 2:
            g.sort(key=lambda c: c["court_id"])
            out.append((g[0]["citation"], [c["court_id"] for c in g], g[0]["court_id"]))
    return out


def duplicate_case_records(m: Model) -> list[tuple]:
    by: dict = defaultdict(list)
    for r in flatten(m.responses):
        if r["source_id"] is not None:
            by[r["source_id"]].append(r)
    fields = ("case_name", "case_name_abbr", "decision_date", "court_abbr", "case_body")
    return [(sid, len(g), min(r["fetch_seq"] for r in g), len({tuple(r[f] for f in fields) for r in g}) == 1)
            for sid, g in by.items() if len(g) >= 2]


def nonstandard_dates(m: Model) -> list[tuple]:
    out = []
    for r in flatten(m.responses):
        d = r["decision_date"]
        ok = False
        if d is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
            try:
                dt.date.fromisoformat(d)
                ok = True
            except ValueError:
                ok = False
        if ok:
            continue
        kind = ("null" if d is None else "year" if re.fullmatch(r"[0-9]{4}", d)
                else "month" if re.fullmatch(r"[0-9]{4}-[0-9]{2}", d) else "other")
        out.append((r["fetch_seq"], r["result_pos"], r["source_id"], d, kind))
    return out


def integer_field_errors(m: Model) -> list[tuple]:
    out = []
    for c in m.courts:
        for f in ("established", "num_judges"):
            if c[f] is None and c[f + "_raw"] is not None:
                out.append((c["court_id"], f, c[f + "_raw"]))
    return out


def _kept_good(m: Model) -> list[dict]:
    return [p for p in kept_pages(m.responses) if body_reason(p["body"]) is None]


def fetch_frontier(m: Model) -> list[tuple]:
    urls = {r["url"] for r in m.responses}
    best = {}
    for p in _kept_good(m):
        nxt = json.loads(p["body"]).get("next")
        if isinstance(nxt, str) and nxt not in urls:
            if nxt not in best or p["fetch_seq"] < best[nxt]["fetch_seq"]:
                best[nxt] = p
    return [(n, p["url"], p["fetch_seq"], p["jurisdiction"]) for n, p in best.items()]


def page_chain_order(m: Model) -> list[tuple]:
    pages = {p["url"]: p for p in _kept_good(m)}
    nxt = {u: json.loads(p["body"]).get("next") for u, p in pages.items()}
    linked = {n for n in nxt.values() if n in pages}
    out = []
    for head in pages:
        if head in linked:
            continue
        chain, u = [], head
        while u in pages and u not in chain:
            chain.append(u)
            u = nxt[u]
        out += [(u, head, i, len(chain), pages[u]["page_no"]) for i, u in enumerate(chain)]
    return out


def empty_case_bodies(m: Model) -> list[tuple]:
    return [(r["fetch_seq"], r["result_pos"], r["source_id"], "missing" if r["case_body"] is None else "empty")
            for r in window(flatten(m.responses)) if not r["case_body"]]


def cases_per_jurisdiction(m: Model) -> list[tuple]:
    by: dict = defaultdict(list)
    for r in flatten(m.responses):
        by[r["jurisdiction"]].append(r)
    out = []
    for j, g in by.items():
        dates = [r["decision_date"] for r in g if r["decision_date"] is not None]
        out.append((j, len(g), len({r["source_id"] for r in g if r["source_id"] is not None}),
                    len({r["fetch_seq"] for r in g}), min(dates, default=None), max(dates, default=None)))
    return out


def merge_responses(m: Model, cutoff=CUTOFF) -> list[tuple]:
    best = {}
    for r in m.responses:
        key = (r["fetched_at"] >= cutoff, r["fetch_seq"])
        if r["url"] not in best or key < best[r["url"]][0]:
            best[r["url"]] = (key, r)
    return [(r["url"], r["body"], r["fetch_seq"], r["page_no"], r["jurisdiction"], r["fetched_at"])
            for _, r in best.values()]


def parse_commands(lines: list[dict]) -> list[tuple]:
    out = []
    for r in lines:
        t = (r["line"] or "").split()
        cmd = t[0] if t else None
        if cmd in ("exit", "help", "all_cases"):
            action, words = cmd, []
        elif cmd in ("cases_matching", "map_matching"):
            action, words = (cmd, [t[1]]) if len(t) >= 2 else ("usage_error", [])
        elif cmd == "time_plot":
            action, words = (cmd, t[1:]) if len(t) >= 2 else ("usage_error", [])
        else:
            action, words = "invalid", []
        out.append((r["line_id"], r["session_id"], r["entered_at"], cmd, action, words))
    return out


def prompt_words(commands: list[tuple], action: str) -> Counter:
    return Counter(w for c in commands if c[4] == action for w in c[5])


def prompt_match_rates(m: Model, commands: list[tuple]) -> list[tuple]:
    req = prompt_words(commands, "map_matching")
    return [(w, a, r, req[w]) for w in req for a, r in m.match_rate_by_state(w)]


def prompt_case_lists(m: Model, commands: list[tuple]) -> list[tuple]:
    return [(w, *row) for w in prompt_words(commands, "cases_matching") for row in m.cases_matching(w)]


def prompt_word_frequency(m: Model, commands: list[tuple]) -> list[tuple]:
    words = list(prompt_words(commands, "time_plot"))
    return [(w, d, f) for _, w, d, f in m.word_frequency(words)]


def append_cases(m: Model, cutoff=CUTOFF) -> list[tuple]:
    before = [r for r in m.responses if r["fetched_at"] < cutoff]
    stored = load_cases(before, m.courts)
    seen = {r["url"] for r in before}
    fresh = [r for r in m.responses if r["fetched_at"] >= cutoff and r["url"] not in seen]
    added = load_cases(fresh, m.courts, first_id=len(stored) + 1)
    return [tuple(c.values()) for c in stored + added]


def cases_matching_any(m: Model, words: list[str]) -> list[tuple]:
    names = m.abbr_name()
    hits = sorted(((st["state_abbr"], case["case_id"], case, court) for case, court, st in m.located()
                   if any(contains(case["case_body"], w) for w in words)), key=lambda t: (t[0], t[1]))
    return [(i + 1, cid, a, names[a], case["case_name"], case["case_name_abbr"], court["court_name"], court["citation"])
            for i, (a, cid, case, court) in enumerate(hits)]
