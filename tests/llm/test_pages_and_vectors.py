"""Page text extraction and vector search on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from yearpanel.llm import html_text, vector_search

PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body>
<header class="site-header"><div>My Site</div></header><div class="menu"><a href=1>Home</a> <a href=2>About</a></div>
<div class="content"><h1>A title</h1><p>This is the first paragraph of the article, long enough to be judged by itself &amp; more.
<p>Short one.<ul><li>an item</li></ul><p>And that is the last of the paragraphs in this article, which is also long enough.</div>
<div class="cookie-notice">We use cookies for the best experience on the site and to measure what you do with it, is that okay?</div>
<div id="comments"><p>I think that this is the best article that I have ever read on the topic and you are right.</p></div>
<form><p>Subscribe to the newsletter for all of the news in your inbox every week.</p></form><footer>&copy; 2024</footer></body>"""


def test_main_text_leaves_out_what_surrounds_the_article():
    lines = html_text.main_text(PAGE).split("\n")
    assert lines[0] == "A title" and lines[2:4] == ["Short one.", "an item"] and len(lines) == 5
    assert lines[1].endswith("judged by itself & more.")


def test_icons_and_custom_elements_hide_no_text():
    page = "<p>one <svg-icon name=a></svg-icon> two <svg viewBox='0 0 1 1'/> three <select-box>four</select-box> <svg><text>no</text></svg> five</p>"
    assert html_text.main_text(page) == "one two three four five"


def test_wrappers_around_the_page_keep_the_article():
    text = "This is the only paragraph of the article, and it is long enough to be judged by itself."
    remark = "<div id=comments><article class=comment><p>I think that this is the best of the articles that I have read.</p></article></div>"
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div class=no-comments>", "</div>"), ("<form action=x>", "</form>")):
        for page in (f"<p>{text}</p>", f"<article><p>{text}</p></article>{remark}", f"<main><p>{text}</p></main><div class=sidebar>More</div>"):
            assert html_text.main_text(f"<body>{start}<nav>Home</nav>{page}{end}</body>") == text
    assert html_text.main_text(f"<div class=has-sidebar><main><p>Short.</p></main></div><div>{text}</div>") == f"Short.\n{text}"


def test_markup_in_a_long_attribute_is_no_text():
    inner = "<p class='menu'>" + "word " * 200 + "</p></div>"
    page = f"""<article><div data-html="{inner}">one</div><svg data-x="{inner}"><text>no</text></svg><p title="{inner}">two</p></article><p>three</p>"""
    assert html_text.main_text(page) == "one\ntwo"
    assert html_text.main_text('<p>a <b and <i>c</i></p><p title="x>d</p><p>e</p>') == "a <b and c\nd\ne"


#: Two sentences each, made up for the tests.
FOREIGN = {
    "zh": "昨天下午，市政府宣布将在河边修建一座新的图书馆，预计明年春天开放。居民们对这个计划表示欢迎，并希望那里有安静的阅览室。",
    "ru": "Вчера городские власти объявили о строительстве новой библиотеки на берегу реки. Жители города рады этому решению и ждут открытия.",
    "pl": "Wczoraj władze miasta ogłosiły budowę nowej biblioteki nad brzegiem rzeki. Mieszkańcy cieszą się z tej decyzji i czekają na otwarcie.",
    "ar": "أعلنت سلطات المدينة أمس عن بناء مكتبة جديدة على ضفة النهر. ورحب السكان بهذا القرار وهم ينتظرون الافتتاح في الربيع المقبل.",
    "en": "Yesterday the city announced that a new library is to be built by the river. People in the town are happy and wait for it to open.",
}


def test_articles_are_found_in_any_language():
    menu = "<ul>" + "".join(f"<li><a href=/{i}>Menu entry {i}</a></li>" for i in range(8)) + "</ul>"
    for text in FOREIGN.values():
        page = f"<body><div>{menu}</div><div><h1>Title</h1><p>{text}</p><p>{text}</p></div><div>{menu}</div></body>"
        assert html_text.main_text(page) == f"Title\n{text}\n{text}"


def test_articles_keep_links_and_tables_but_no_buttons():
    text = FOREIGN["en"]
    link = "<p><a href=x>The whole of this paragraph is a link to another page, and it is part of the article.</a></p>"
    page = f"<p>{text}</p>{link}<button class=b><div>Share</div> now</button><p>Read <button>Copy</button>on.</p><h2><button>Part</button></h2><p>{text}</p>"
    want = [text, "The whole of this paragraph is a link to another page, and it is part of the article.", "Read on.", "Part", text]
    assert html_text.main_text(f"<body><p>Top</p><article>{page}</article></body>").split("\n") == want
    names = "Anna Lindqvist, Tomasz Zielinski, Maria Papadopoulou, Kenji Watanabe, Aisha Rahman"
    table = f"<table><tr><th>Members</th><td>{names}</td></tr></table>"
    assert html_text.main_text(f"<div><p>{text}</p>{table}<p>{text}</p></div>").split("\n") == [text, "Members", names, text]


def test_odd_pages_have_defined_texts(spark):
    pages = [None, "", "plain text", "a < b and c", "<article><p>cut off <b", "<nav>menu</nav><p>x</p>"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("text", F.lit("old"))
    got = html_text.extract_text(df)
    assert got.columns == ["page_id", "text"]
    assert [r.text for r in got.orderBy("page_id").collect()] == ["", "", "plain text", "a < b and c", "cut off", "x"]


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 8)).round(1).tolist()  # rounding makes ties
    odd = [(9000, None), (9001, [1.0, None] * 4), (9002, [float("nan")] * 8), (9003, [float("inf")] * 8), (9004, [1.0, 2.0]), (None, vectors[0])]
    df = spark.createDataFrame(list(enumerate(vectors)) + odd, "vec_id long, embedding array<float>").repartition(3)
    got = sorted(map(tuple, vector_search.search(df, F.col("id") % 50 == 0).collect()))
    whole = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(best)]
    assert got == want
    assert vector_search.search(df.limit(0), F.col("id") % 50 == 0).count() == 0


def test_one_large_vector_takes_no_result_from_the_others(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    for large in (5e5, 1e12, 1e30):
        vectors[7, 3] = large
        df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>").coalesce(1)
        got = sorted(map(tuple, vector_search.search(df, F.col("id").isin(0, 7, 300)).collect()))
        whole = [[max(-2**63, min(2**63 - 1, int(np.floor(256 * float(x))))) for x in v] for v in vectors]
        want = []
        for q in (0, 7, 300):
            scores = {i: max(2 - 2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))) for i, v in enumerate(whole) if i != q}
            want += [(q, r + 1, i, scores[i]) for r, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:5])]
        assert got == want
