import random

from costpanel.llm.language import declared_language, identify_languages

WORDS = {"en": "the of and that with thing other".split(), "de": "der die und nicht über schön eine".split(), "fr": "le la très où être des une".split()}


def test_held_out_pages(rows):
    draw = random.Random(6)
    text = lambda lang, n: " ".join(draw.choice(WORDS[lang]) for _ in range(n))
    docs = [(i, text(lang, 80), lang) for i, lang in enumerate(list(WORDS) * 60)] + [(999, "x", None), (998, None, "en")]
    pages, want = [], {}
    for i in range(300):
        lang = draw.choice(list(WORDS))
        said = lang if draw.random() < 0.8 else "en"
        # every fifth page says next to nothing itself
        body = "ok" if i % 5 == 0 else text(lang, 30)
        pages.append((i, f"https://www.{lang}{i % 4}.example.com/{i}", f'<html lang="{said}"><script>var the = "of and";</script><p>{body}</p>'))
        want[i] = lang
    odd = [(1000, None, None), (1001, "", ""), (1002, "http://a b", "<html lang=xx><script>" * 3000), (1002, "nonsense", "<!-- x")]
    table = rows([(*p, 1) for p in pages + odd], "page_id long, url string, html string, language int")
    got = identify_languages(table, rows(docs, "doc_id long, text string, lang string")).collect()
    assert len(got) == len(pages) + len(odd)
    assert sum(want.get(r.page_id) == r.language for r in got) >= 0.97 * len(pages)
    assert all(0 < r.probability <= 1.0001 for r in got)


def test_rare_languages_are_known(rows):
    draw = random.Random(8)
    # made-up words: each rare language has its own, and one document in more than 2,000
    rare = {f"{a}{b}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)] for a in "qxyz" for b in "abcdefghijklmnopqrstuvwxyz"}
    text = lambda words: " ".join(draw.choices(words, k=60))
    docs = [(i, text(WORDS["en"]), "en") for i in range(2000)] + [(3000 + i, text(w), lang) for i, (lang, w) in enumerate(rare.items())]
    pages = [(i, f"https://{lang}.example.com/", f'<html lang="{lang}">{text(w)}') for i, (lang, w) in enumerate([*rare.items(), ("en", WORDS["en"])])]
    got = identify_languages(rows(pages, "page_id long, url string, html string"), rows(docs, "doc_id long, text string, lang string")).collect()
    want = [*rare, "en"]
    assert [(r.language, r.text_language, r.declared) for r in sorted(got)] == [(x, x, x) for x in want]


def test_declaration_stands_anywhere():
    known = ["de", "en", "fil"]
    assert declared_language("<!-- <html lang=en> " + "x" * 5000 + " -->" + " " * 5000 + '<!doctype html><HTML class=a lang="de-AT">', known) == "de"
    assert declared_language("<script>'<html lang=en>'</script><p>", known) == "none"
    assert [declared_language(f"<html lang={x}>", known) for x in ("fil", "eng", "sv", "")] == ["fil", "en", "other", "none"]
    assert declared_language("<html " * 100_000, known) == "none"


def test_empty_tables(rows):
    none, pages = rows([], "doc_id long, text string, lang string"), rows([(1, "u", "h")], "page_id long, url string, html string")
    assert identify_languages(pages, none).collect() == []
    assert identify_languages(pages.limit(0), rows([(1, "the", "en")], "doc_id long, text string, lang string")).collect() == []
