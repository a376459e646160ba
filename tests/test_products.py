"""Communities, purchase sequences, similar names and stock levels on small made-up sales, against plain computations."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from etoile.plans.communities import product_communities
from etoile.plans.names import similar_catalogue_names
from etoile.plans.planning import store_season_stock_levels
from etoile.plans.sequences import purchase_sequences
from feeds import day, star_of


def plain_modularity(links, group):
    """``links`` maps pairs of products to weights, ``group`` products to communities."""
    weight, inside, total = sum(links.values()), Counter(), Counter()
    for (a, b), w in links.items():
        total[group[a]] += w
        total[group[b]] += w
        inside[group[a]] += w * (group[a] == group[b])
    return sum(inside[g] / weight - (total[g] / 2 / weight) ** 2 for g in total)


def greedy_groups(links, nodes):
    """Move single products to the community that raises modularity most until none does."""
    group, moved = {n: n for n in nodes}, True
    while moved:
        moved = False
        for n in nodes:
            best = max(sorted(set(group.values())), key=lambda g: plain_modularity(links, group | {n: g}))
            if plain_modularity(links, group | {n: best}) > plain_modularity(links, group) + 1e-9:
                group[n], moved = best, True
    return group


def test_communities_reach_the_modularity_of_single_moves(spark):
    rng = random.Random(3)
    sales = []
    for basket in range(400):  # three kinds of products; some baskets mix them
        kind = rng.randrange(3)
        sales += [(basket, f"{kind if rng.random() < 0.85 else rng.randrange(3)}-{rng.randrange(6)}", 1, "S", 1, 1) for _ in range(3)]
    sales += [(900, "alone", 1, "S", 1, 1)]
    baskets = defaultdict(set)
    for n, p, *_ in sales:
        baskets[n].add(p)
    links = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    rows = product_communities(star_of(spark, sales)).collect()
    group = {r["produit_id"]: r["communaute"] for r in rows}
    members = defaultdict(list)
    for p, g in group.items():
        members[g].append(p)
    assert len(rows) == len(group) == len({s[1] for s in sales}) and group["alone"] == "alone"
    assert all(r["communaute"] == min(members[r["communaute"]]) and r["taille"] == len(members[r["communaute"]]) for r in rows)
    nodes = sorted({p for pair in links for p in pair})
    assert plain_modularity(links, group) >= 0.95 * plain_modularity(links, greedy_groups(links, nodes)) > 0.3


def test_communities_without_links(spark):
    assert product_communities(star_of(spark, [])).count() == 0
    assert [tuple(r) for r in product_communities(star_of(spark, [(0, "a", 1, "S", 1, 1), (0, "a", 2, "S", 1, 1)])).collect()] == [("a", "a", 1)]


def test_sequences_against_all_paths(spark):
    rng = random.Random(5)
    sales = [(rng.randrange(60), rng.choice("aaabbcd"), c, "S", 1, 1) for c in range(40) for _ in range(rng.randint(1, 7))]
    bought = defaultdict(set)
    for n, p, c, *_ in sales:
        bought[c].add((n, p))

    def followed(visits):  # every path through one customer's purchases
        paths = [((p,), n) for n, p in visits]
        while paths:
            paths = [((*seq, p), n) for seq, last in paths for n, p in visits if 1 <= n - last <= 10]
            yield from (seq for seq, _ in paths)

    counts = Counter(seq for visits in bought.values() for seq in set(followed(visits)))
    expected = {seq: n for seq, n in counts.items() if n >= 4 and n / len(bought) >= 0.1}
    rows = purchase_sequences(star_of(spark, sales), ecart_max=10, min_support=0.1, min_clients=4).collect()
    assert {tuple(r["sequence"]): r["clients"] for r in rows} == expected and len(rows) == len(expected)
    assert max(map(len, expected)) >= 3 and any(a == b for a, b, *_ in expected)
    assert all(r["longueur"] == len(r["sequence"]) and r["support"] == r["clients"] / len(bought) for r in rows)


def test_sequences_without_sales(spark):
    assert purchase_sequences(star_of(spark, [])).count() == 0


def edits(text, letters):
    """All texts one edit away."""
    for i in range(len(text) + 1):
        yield from (text[:i] + c + text[i:] for c in letters)
        yield from (text[:i] + c + text[i + 1:] for c in ("", *letters))
        yield text[:i] + text[i + 1:i + 2] + text[i:i + 1] + text[i + 2:]


def test_similar_names_against_all_edits(spark):
    rng = random.Random(8)
    names = ["".join(rng.choice("abB é1") for _ in range(rng.randint(1, 5))) for _ in range(120)]
    names += ["Café 1kg", "CAFÉ  1kg", "Cafe 2kg", "Cfae 1kg", "́", "́́", "x", None]

    def form(name):
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).lower()
        while "  " in bare:
            bare = bare.replace("  ", " ")
        return bare

    counts = Counter(n for n in names if n is not None)
    expected = set()
    for a, b in product(counts, counts):
        x, y = form(a), form(b)
        digits = [[c for c in t if c.isdigit()] for t in (x, y)]
        if a < b and digits[0] == digits[1] and (x == y or y in set(edits(x, set(y)))):
            expected.add(("designation", a, b, int(x != y), counts[a], counts[b]))
    products = spark.createDataFrame([(n, "same", f"maker {i}") for i, n in enumerate(names)], "designation string, categorie string, fournisseur string")
    found = [tuple(r) for r in similar_catalogue_names(products).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {e[3] for e in expected} == {0, 1}


@pytest.mark.parametrize("service", [0.5, 0.95])
def test_stock_levels_against_every_week(spark, service):
    rng = random.Random(9)
    sales = [(rng.randrange(300), rng.choice("ab"), c, rng.choice("ST"), rng.randint(1, 9), 1) for c in range(150)]
    sales += [(n, "daily", 1, "S", 2, 1) for n in range(300)]
    sold = Counter()
    for n, p, _, s, q, _ in sales:
        sold[s, p, n] += q
    first, last = min(s[0] for s in sales), max(s[0] for s in sales)
    expected = set()
    for s, p in {(s, p) for s, p, _ in sold}:
        weeks = defaultdict(list)
        for end in range(first + 6, last + 1):
            weeks[(day(end).month + 2) // 3].append(sum(sold[s, p, n] for n in range(end - 6, end + 1)))
        for quarter, demand in weeks.items():
            level = next(x for x in range(max(demand) + 1) if sum(d <= x for d in demand) / len(demand) >= service)
            if level:
                expected.add((s, p, quarter, level, max(demand)))
    assert {tuple(r) for r in store_season_stock_levels(star_of(spark, sales), service).collect()} == expected


def test_stock_levels_of_less_than_a_week(spark):
    assert store_season_stock_levels(star_of(spark, [])).count() == 0
    assert store_season_stock_levels(star_of(spark, [(0, "a", 1, "S", 1, 1), (5, "a", 1, "S", 1, 1)])).count() == 0
