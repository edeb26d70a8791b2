"""Plain Python versions of the corpus reports, for small tables."""
import base64
import hashlib
import re
from collections import defaultdict, Counter
WORD = re.compile('[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+')
PLAIN_WORD = re.compile('[^\\x20\\x09-\\x0D]+')


def lower(t):
    return (t or '').translate({i: i + 32 for i in range(65, 91)})


def benchmark_hits(docs, items):
    wins = defaultdict(set)
    for i, t in items:
        w = WORD.findall(lower(t))
        if not w:
            continue
        for k in range(max(1, len(w) - 9)):
            wins[tuple(w[k:k + 10])].add(i)
    lens = {len(x) for x in wins}
    out = []
    for d, t in docs:
        w = WORD.findall(lower(t))
        hit = set()
        it = set()
        for L in lens:
            for k in range(len(w) - L + 1):
                if (x := tuple(w[k:k + L])) in wins:
                    hit |= set(range(k, k + L))
                    it |= wins[x]
        it = sorted((str(x) for x in it if x is not None))
        out.append((d, len(w), len(hit), len(it), hashlib.sha256(','.join(it).encode()).hexdigest(), bool(hit)))
    return out
PHRASES = {('mit', 'license'): 'mit', ('apache', 'license'): 'apache', ('general', 'public', 'license'): 'gpl'}


def license_places(docs):
    out = []
    for d, t in docs:
        w = WORD.findall(lower(t))
        s = []
        l = set()
        for p, lab in PHRASES.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k:k + len(p)]) == p:
                    s.append(k)
                    l.add(lab)
        out.append((d, len(w), len(s), min(s, default=None), max(s, default=None), ','.join(sorted(l))))
    return out


def archive_entries(pages):
    rows = []
    first = {}
    for p, h in pages:
        b = (h or '').encode()
        g = base64.b32encode(hashlib.sha1(b).digest()).decode()
        rows.append((p, len(b), g))
    out = []
    for p, n, g in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        if g in first:
            out.append((p, n, g, 'revisit', first[g]))
        else:
            first[g] = p
            out.append((p, n, g, 'response', None))
    return out


def known_passages(docs):
    first = {}
    W = []
    for d, t in docs:
        w = PLAIN_WORD.findall(t or '')
        W.append((d, w))
        k = -10 ** 19 if d is None else d
        for i in range(len(w) - 12):
            x = tuple(w[i:i + 13])
            first[x] = min(first.get(x, 10 ** 19), k)
    out = []
    for d, w in W:
        r = set()
        k = -10 ** 19 if d is None else d
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < k:
                r |= set(range(i, i + 13))
        out.append((d, len(w), len(r), hashlib.sha256(' '.join((x for i, x in enumerate(w) if i not in r)).encode()).hexdigest()))
    return out


def repeated_bytes(docs, L=400):
    c = Counter()
    B = [(d, (t or '').encode()) for d, t in docs]
    for d, b in B:
        for i in range(len(b) - L + 1):
            c[hash(b[i:i + L])] += 1
    out = []
    for d, b in B:
        f = bytearray(len(b))
        e = -1
        for i in range(len(b) - L + 1):
            if c[hash(b[i:i + L])] > 1:
                s = max(i, e)
                f[s:i + L] = b'\x01' * (i + L - s)
                e = i + L
        runs = sum((1 for i in range(len(b)) if f[i] and (i == 0 or not f[i - 1])))
        out.append((d, len(b), sum(f), runs, hashlib.sha256(bytes((x for x, y in zip(b, f) if not y))).hexdigest()))
    return out


def near_duplicates(docs, k=4, pct=85):
    S = []
    for d, t in docs:
        w = PLAIN_WORD.findall(lower(t))
        S.append((d, frozenset((tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1)))) if w else frozenset()))
    p = list(range(len(S)))

    def f(x):
        while p[x] != x:
            p[x] = p[p[x]]
            x = p[x]
        return x
    inv = defaultdict(list)
    for i, (d, s) in enumerate(S):
        c = Counter((j for x in s for j in inv[x]))
        for j, n in c.items():
            if 100 * n >= pct * (len(s) + len(S[j][1]) - n):
                p[f(i)] = f(j)
        for x in s:
            inv[x].append(i)
    m = {}
    for i, (d, _) in enumerate(S):
        if d is not None:
            m[f(i)] = min(m.get(f(i), d), d)
    return [(d, len(s), m.get(f(i))) for i, (d, s) in enumerate(S)]


def runs_of(words):
    """Start, length and period of all maximal runs of four periods and six words."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def word_runs(docs):
    out = []
    for i, t in docs:
        words = PLAIN_WORD.findall(t or '')
        runs = runs_of(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        left = ' '.join(w for k, w in enumerate(words) if k not in gone)
        lines = ''.join(f'{s},{n},{q}\n' for s, n, q in runs)
        out.append((i, len(words), len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                    hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest()))
    return out


def cheapest_repair(turns):
    """Cost and edits for (role, text, fault) turns, by trying everything from the end."""
    best = {}
    follow = {'': 'u', 's': 'u', 'u': 'a', 'a': 'u'}
    inf = (10**9, '')
    for i in range(len(turns), -1, -1):
        for state in follow:
            best[i, state] = (0, '') if i == len(turns) and state in ('', 'a') else inf
        for _ in range(4):
            for state, after in follow.items():
                ways = [best[i, state], (best[i, after][0] + 2, 'I' + best[i, after][1])]
                if i < len(turns):
                    role, _, fault = turns[i]
                    ways.append((best[i + 1, state][0] + 3, 'D' + best[i + 1, state][1]))
                    if fault not in ('blank', 'duplicate'):
                        more = fault == 'truncated'
                        ways.append((best[i + 1, after][0] + 2 + more, 'R' + best[i + 1, after][1]))
                        if role[:1] == after or (state == '' and role[:1] == 's'):
                            kept = best[i + 1, role[:1]]
                            ways.append((kept[0] + more, 'K' + kept[1]))
                best[i, state] = min(ways)
    return best[0, '']


def repaired(rows):
    """A report per conversation from (conv_id, turn, role, text) rows."""
    talks = defaultdict(list)
    for c, t, r, x in rows:
        talks[c].append((t is not None, t or 0, r if r is not None else ' ', x if x is not None else ' '))
    out = []
    for c, turns in talks.items():
        turns.sort()
        seen, flagged = set(), []
        for _, _, r, x in turns:
            fault = ('blank' if not PLAIN_WORD.search(x) else 'duplicate' if (r, x) in seen
                     else 'truncated' if PLAIN_WORD.findall(x)[-1][-1] not in '.!?' else None)
            seen.add((r, x))
            flagged.append((r, x, fault))
        cost, audit = cheapest_repair(flagged)
        state, left, at = '', [], iter(flagged)
        for edit in audit:
            role, text = ('', '') if edit == 'I' else next(at)[:2]
            if edit == 'D':
                continue
            if edit != 'K':
                role = 'assistant' if state == 'u' else 'user'
            left.append(f'{role}:{text}')
            state = role[:1]
        numbers = {t for known, t, _, _ in turns if known}
        faults = Counter(f for _, _, f in flagged)
        illegal = sum(a[0][:1] + b[0][:1] not in ('su', 'ua', 'au') for a, b in zip(flagged, flagged[1:]))
        out.append((c, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults['blank'],
                    faults['duplicate'], faults['truncated'], illegal, cost, audit,
                    hashlib.sha256('\n'.join(left).encode()).hexdigest()))
    return out
