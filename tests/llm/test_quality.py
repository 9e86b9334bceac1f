"""The learned quality score and the line rules, on made-up texts."""

from __future__ import annotations

import random
import textwrap
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.llm.quality_model import fit_quality, score_quality, with_statistics
from loanlens.llm.quality_rules import apply_rules, clean_documents, judge, repeated_words

PROSE = "The river rose in spring. People moved their boats to the upper bank, as they did every year."


def sample(n: int):
    """Prose (label 1) beside shouting, listings and symbol clutter (label 0)."""
    rng = random.Random(3)
    words = "river boat spring people bank year water field stone house tree road".split()
    rows = []
    for i in range(n):
        text = ". ".join(" ".join(rng.choices(words, k=rng.randint(4, 12))).capitalize() for _ in range(rng.randint(1, 20))) + "."
        if i % 3 == 0:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", " | "), text.replace(" ", "### ")])
        rows.append((i, text, int(i % 3 != 0)))
    return rows


def test_scores_rank_held_out_documents(spark):
    docs = spark.createDataFrame(sample(900), "doc_id long, text string, label int")
    stats = with_statistics(docs).join(docs.select("doc_id", "label"), "doc_id")
    model = fit_quality(stats.where("doc_id < 600"))
    held_out = score_quality(stats.where("doc_id >= 600"), model).collect()
    assert all(0 <= r.score <= 1 for r in held_out)
    good, bad = ([r.score for r in held_out if r.label == x] for x in (1, 0))
    won = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / len(good) / len(bad)
    assert won > 0.97
    assert sum((r.score >= 0.5) == r.label for r in held_out) > 0.95 * len(held_out)


def test_scores_of_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x" * 100_000), (4, PROSE)], "doc_id long, text string")
    stats = with_statistics(docs)
    assert fit_quality(stats.withColumn("label", F.lit(None).cast("int"))) is None
    assert {r.score for r in score_quality(stats, None).collect()} == {0.5}
    one_class = fit_quality(stats.withColumn("label", F.lit(1)))
    assert all(r.score > 0.9 for r in score_quality(stats, one_class).collect())
    assert score_quality(stats.limit(0), one_class).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40))
def test_repeated_words(words):
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    assert repeated_words(words) == len({i + j for i, r in enumerate(runs) if counts[r] > 1 for j in range(5)})


def test_clean_texts_lose_nothing():
    wrapped = "\n".join(textwrap.wrap("The river, which had been low all winter, rose in spring and reached the upper bank before anybody had moved the boats. " * 2, 40))
    for text in [
        "नदी वसंत में बढ़ गई और लोग अपनी नावें ऊपर ले गए।\nयह हर साल होता है।",
        "دریا بہار میں چڑھ گیا اور لوگ اپنی کشتیاں اوپر لے گئے۔\nیہ ہر سال ہوتا ہے۔",
        "Գետը գարնանը բարձրացավ և մարդիկ իրենց նավակները տեղափոխեցին վերև։\nԱյդպես է ամեն տարի։",
        wrapped,
        PROSE + "\nShe baked a cookie for the judge.\nThe law of copyright is old.\nHe wanted to read more books.",
    ]:
        assert judge(text, 0.5)[-1] == text
    assert judge(wrapped + "\n\nHome News Sport\n\nWe use cookies.\nCopyright 2020 The Site.", 0.5)[-1] == wrapped + "\n\n"
    assert judge("Home\n" + wrapped, 0.5)[-1] == wrapped


def test_rules(spark):
    texts = {
        1: PROSE,
        2: PROSE + "\nHome | News | Sport | Weather | Travel\nAll rights reserved.\n" + PROSE,
        3: "Home | News | Sport | Weather | Travel | Money | Shop | Games | Music | Books",
        4: "Buy### now*** cheap$$$ pills&&& here%%% today### only*** for&&& you$$$ my%%% friend###.",
        5: "Too short.",
        6: None,
        7: "",
        8: "one two three four five six. " * 30,
        9: "First line.\nFirst line.\n\n \n" + PROSE + " <b>&</b>",
        10: "\x0b \t",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    assert {i for i, r in got.items() if r.kept} == {1, 9}
    assert {i for i, r in got.items() if r.base_failed} == {2, 5, 6, 7, 8, 10}
    assert got[9].n_dup_lines == 1 and got[9].n_symbols == 5 and got[9].word_chars == sum(map(len, texts[9].split()))
    assert got[2].clean_text == PROSE + "\n" + PROSE and got[2].n_dup_lines == 1
    assert got[6].n_words == got[10].n_words == 0
    kept = clean_documents(docs.select("doc_id", "text", F.lit(0).alias("n_chars"))).collect()
    assert {(r.doc_id, r.n_chars) for r in kept} == {(1, len(PROSE)), (9, len(texts[9]))}
    assert apply_rules(docs.limit(0)).count() == 0


@pytest.mark.parametrize("notice", [
    "Tous droits réservés.", "Nous utilisons des cookies pour améliorer ce site.", "Abonnez-vous à notre newsletter !", "Mentions légales et contact.",
    "Alle Rechte vorbehalten.", "Wir verwenden Cookies.", "Diese Seite nutzt technische Cookies.", "Jetzt anmelden!", "Impressum und Kontakt.",
    "Todos los derechos reservados.", "Utilizamos cookies propias.", "Suscríbete ahora a las noticias.", "Haz clic aquí.",
])
def test_notices_in_other_languages_go(notice):
    text = PROSE + "\n" + notice
    assert judge(text, 0.5)[-1] == PROSE


@pytest.mark.parametrize("line", [
    "Les cookies de sa grand-mère sont au chocolat.", "Il a acheté la suite du livre.", "Les droits de l'homme sont réservés à personne.",
    "Das Recht auf Datenschutz gilt für alle.", "Sie nutzt den Garten jeden Tag.", "Er liest die Nutzungsbedingungen nie.",
    "Las galletas están en la mesa.", "La política de la ciudad cambió.", "Usa el tren todos los días.",
])
def test_sentences_on_such_topics_stay(line):
    text = PROSE + "\n" + line
    assert judge(text, 0.5)[-1] == text
