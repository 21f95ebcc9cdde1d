import random

from orderly.llm.html import blocks, extract_text, main_texts, padded, scores, trained, training_page, vectors


def test_held_out_accuracy():
    rng, right, total = random.Random(2024), 0, 0
    for _ in range(300):
        page, content = training_page(rng)
        found = blocks(page)
        guess = scores(trained(), *padded([vectors(found)]))[0][:, 0, 0] > 0.5
        right += sum(g == (text in content and "title" not in path) for g, (path, text, _) in zip(guess, found, strict=True))
        total += len(found)
    assert right / total > 0.99


def test_blocks_of_untidy_markup():
    page = """<p class="Big-One">a &amp; b<br>c<p>d <a href='>'>link</a><!-- <p>no --><script>if (a<b) "</p>"</script> <i>e</b></i></ul>
        <ul><li>f<li>g&nbsp;&#233;</ul>tail < 3<style>x"""
    assert [(path, text) for path, text, _ in blocks(page)] == [
        (("p", "big", "one"), "a & b c"), (("p",), "d link e"), (("p", "ul", "li"), "f"), (("p", "ul", "li"), "g é"), (("p",), "tail < 3")]


def test_pages_do_not_depend_on_their_neighbours():
    rng = random.Random(5)
    pages = [training_page(rng)[0] for _ in range(40)] + ["", "<p></p>"]
    assert main_texts(trained(), pages) == [main_texts(trained(), [p])[0] for p in pages]


def test_table(spark):
    text = "Thander inge rethan onst the hean, and ered was the onor. " * 3  # invented words
    page = f'<body><nav><a href="/a">Menu</a></nav><article><h1>On thander</h1><p>{text}</p></article><footer>&copy; Someone</footer></body>'
    table = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "y"), (3, "v", "", "z")], "page_id long, url string, html string, text string")
    got = {r["page_id"]: (r["url"], r["text"]) for r in extract_text(table).collect()}
    assert got == {1: ("u", "On thander\n\n" + text.strip()), 2: (None, ""), 3: ("v", "")}
    assert extract_text(table.where("false")).collect() == []


def test_hidden_elements_without_an_end_hide_nothing_else():
    for start in ['<svg class="icon"/>', "<svg>", "<noscript>", "<select>", "<template>", "<iframe src='x'>"]:
        name = start.strip("<>").split(" ")[0]
        for rest in ["", f"<{name}><b>no</b></{name}>", f"<{name}>no<{name}>no</{name}>no</{name}>"]:
            assert [text for _, text, _ in blocks(f"<p>a</p>{start}<p>b</p>{rest}<p>c</p>")] == ["a", "b", "c"]
    assert [text for _, text, _ in blocks("<p>a</p><script>'<svg>'</script><p>b</p><svg>no</svg><p>c</p><textarea><p>no</p>")] == ["a", "b", "c"]
