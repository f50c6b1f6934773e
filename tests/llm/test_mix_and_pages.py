"""Source targets with long documents, and pages with awkward markup. All texts are made up
for the tests."""

import random

from tillaudit.llm import html_text, mixing


def water_level(sizes, weights, most):
    """Targets by repeated clamping and resharing."""
    left, targets, open_sources = sum(sizes), {}, set(range(len(sizes)))
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / weight > most * sizes[i]}
        if not full:
            return targets | {i: left * weights[i] / weight for i in open_sources}
        targets |= {i: most * sizes[i] for i in full}
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def test_one_very_long_document_does_not_keep_a_source_from_its_target(spark):
    rng = random.Random(9)
    rows = []
    for source in ("a", "b", "c", "d", None):
        lengths = [rng.randint(1, 30) for _ in range(rng.choice([300, 500, 700]))] + [5000]
        rows += [(len(rows) + i, source, "w " * n, 1.0, "kept") for i, n in enumerate(lengths)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, target double, source_size string")
    out = mixing.mix_sources(frame).collect()
    assert len(out) == len(rows) and len(out[0]) == len({*frame.columns, "size", "copies", "taken"})
    sources = sorted({r["source"] for r in out}, key=lambda s: (s is None, s))
    sizes = [sum(r["size"] for r in out if r["source"] == s) for s in sources]
    wanted = water_level(sizes, [1, 2, 3, 1, 2], 3)
    for i, source in enumerate(sources):
        mine = [r for r in out if r["source"] == source]
        assert {r["source_size"] for r in mine} == {sizes[i]}
        assert abs(mine[0]["target"] - wanted[i]) < 1e-6
        assert abs(sum(r["taken"] for r in mine) - wanted[i]) <= max(1, 0.01 * wanted[i])
        assert all(r["taken"] <= 3 * r["size"] for r in mine)


def extract(page):
    return html_text.extract_text(page, html_text.block_classifier())


STORY = "The river rose again last night and the old bridge had to be closed to all traffic until the water falls. " * 3


def test_a_menu_of_links_in_one_block_is_no_text():
    menu = "<div><a href=/>Home</a> <a href=/n>News</a>\n<a href=/s>Sport</a> <a href=/c>Contact</a></div>"
    assert html_text.text_blocks(menu)[0][1:3] == (4, 4)
    assert extract(f"<body>{menu}<p>{STORY}</p>{menu}</body>") == STORY.strip()


def test_apostrophes_in_unquoted_attributes_open_no_quotation():
    page = f"<p title=Bob's>{STORY}</p><p>Second one, which goes on for some words.</p><p title='a > b'>{STORY}</p><p class=\"x>y\">It's over now, they said.</p>"
    assert extract(page).split("\n") == [STORY.strip(), "Second one, which goes on for some words.", STORY.strip(), "It's over now, they said."]


def test_link_lists_inside_an_article_are_left_out():
    links = "".join(f"<li><a href=/{i}>Another story {i}</a></li>" for i in range(4))
    assert extract(f"<article><h1>Bridge closed</h1><p>{STORY}</p><ul>{links}</ul></article>") == f"Bridge closed\n{STORY.strip()}"
    assert extract(f"<article><h1><a href=/b>Bridge closed again</a></h1><p>{STORY}</p></article>") == f"Bridge closed again\n{STORY.strip()}"
