import random

import pytest

from forgelens.llm.language import LanguageModel, identify_languages
from forgelens.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import collect_by_key

ENGLISH = (
    "the weather is fine and the children are playing with their friends in the garden "
)
GERMAN = (
    "das Wetter ist schön und die Kinder spielen mit ihren Freunden draußen im Garten "
)
FRENCH = "il fait très beau et les enfants jouent avec leurs amis dans le jardin "


def fit(spark, rows):
    return LanguageModel.fit(
        create_literal_df(spark, rows, "lang string, text string").coalesce(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [("en", ENGLISH), ("de", GERMAN), ("fr", FRENCH), (None, "x"), ("xx", None)],
    )


def run_language_identification(
    spark, model, pages, output_cols=("language", "probability")
):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)
    result_df = identify_languages(with_clashing_columns(pages_df), model)
    predictions = collect_by_key(result_df, "page_id", *output_cols)
    return [predictions[page_id] for page_id in sorted(predictions)]


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl = [
        (f"http://site{n}.example.com", f"<html lang=en>{ENGLISH}") for n in range(30)
    ]
    crawl += [("http://www.blatt.org/x", GERMAN)] * 12 + [
        ("http://fr.blatt.org", FRENCH)
    ] * 8
    cases = {
        (
            "http://www.blatt.org",
            f'<html lang="de"><nav>{GERMAN * 9}</nav><p>{FRENCH}',
        ): "fr",
        ("http://new.example.net", '<HTML class="a" lang="FR-ca">1914'): "fr",
        (
            "http://new.example.net",
            '<meta content="de" http-equiv="Content-Language">',
        ): "de",
        ("http://fr.blatt.org/empty", None): "fr",
        ("http://shop.blatt.org", ""): "de",
        ("http://unseen.fr", "<html lang='zz'><script>the and the</script>"): "fr",
        (None, None): "en",
        ("not an address", "<" * 50_000 + "1 " * 500_000 + GERMAN): "de",
    }
    predictions = run_language_identification(spark, model, [*cases, *crawl])
    assert [language for language, _ in predictions[: len(cases)]] == list(
        cases.values()
    )
    assert all(1 / 3 < probability <= 1 for _, probability in predictions)


def test_overrides_declared_language_contradicted_by_crawl(spark, model):
    crawl = [(None, f"<html lang=en>{GERMAN}")] * 40 + [
        (None, f"<html lang=en>{ENGLISH}")
    ] * 10
    assert (
        run_language_identification(spark, model, [(None, "<html lang=en>"), *crawl])[
            0
        ][0]
        == "de"
    )


def test_text_language_tolerates_unusual_markup_and_is_null_without_text(spark, model):
    prefixes = [
        "<nav-bar>",
        "<nav/>",
        "<aside class=a>" * 20_000,
        "<script src='a'/>",
        "<styled>",
    ]
    pages = [(None, prefix + GERMAN) for prefix in prefixes] + [
        (None, None),
        (None, "<p>1914"),
    ]
    assert (
        run_language_identification(spark, model, pages, ["text_language"])
        == ["de"] * 5 + [None] * 2
    )


def test_fusion_outperforms_text_only_on_short_pages_with_noisy_declarations(
    spark, model
):
    rng, labels, pages = random.Random(1), [], []
    unseen_texts = dict(
        en="rain then home late", de="Regen dann Heim spät", fr="pluie puis chez tard"
    )
    for i in range(600):
        labels.append(label := model.languages[i % 30 % 3])
        declared = label if rng.random() < 0.7 else rng.choice(model.languages)
        training_text = {"en": ENGLISH, "de": GERMAN, "fr": FRENCH}[label]
        words = (training_text if i < 300 else unseen_texts[label]).split()
        text = " ".join(rng.sample(words, 2))
        pages.append((f"http://site{i % 30}.example", f"<html lang={declared}>{text}"))
    predictions = run_language_identification(
        spark, model, pages, ["text_language", "language"]
    )
    text_accuracy, fused_accuracy = (
        sum(map(str.__eq__, predicted, labels)) / 600 for predicted in zip(*predictions)
    )
    assert fused_accuracy > text_accuracy + 0.05


def test_posteriors_match_brute_force(spark, model):
    rng = random.Random(1)
    words = f"{ENGLISH} {GERMAN} {FRENCH} 1914".split()
    hosts = [
        f"{a}.{b}.{c}"
        for a in ("www", "m")
        for b in ("one", "two")
        for c in ("com", "org")
    ]
    declared_languages = [None, "zz", "en", "en", "de", "fr"]
    texts = (" ".join(rng.sample(words, i % 4)) for i in range(120))
    pages = [
        (rng.choice(hosts), rng.choice(declared_languages), text) for text in texts
    ]
    html_pages = [
        (host, f"<html lang='{declared or ''}'>{text}")
        for host, declared, text in pages
    ]
    expected = brute_force.compute_language_posteriors(
        {"en": ENGLISH, "de": GERMAN, "fr": FRENCH}, pages
    )
    assert run_language_identification(spark, model, html_pages) == [
        (model.languages[posterior.argmax()], pytest.approx(posterior.max(), rel=1e-4))
        for posterior in expected
    ]


def test_ties_and_empty_tables(spark, model):
    assert model.languages == ("de", "en", "fr")
    assert run_language_identification(spark, model, [(None, None)]) == [
        ("de", pytest.approx(1 / 3))
    ]
    assert run_language_identification(spark, model, []) == []
    assert run_language_identification(
        spark, fit(spark, []), [("http://a.fr", FRENCH)]
    ) == [(None, None)]
