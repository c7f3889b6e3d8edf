"""Boilerplate lines with varying fields go everywhere but in their first document."""

from __future__ import annotations

from pitenrich.llm import lines

SCHEMA = "doc_id long, text string, line string, dropped int"


def cleaned(docs, **options):
    return {(r.doc["doc_id"], r.doc["text"]): r.cleaned for r in lines.without_boilerplate(docs, **options).collect()}


def test_varying_fields_and_odd_rows(spark):
    # Made-up pages: a dated notice, a long licence line with a changing name, odd texts.
    notice = "Printed on {} from page {} of this site"
    licence = ("This text is given away by {} under a free licence and you may copy it as long as you keep this very line "
               "where it stands and do not ask for money")
    rows = [(i, f"own words of page number {'x' * i} and more\n{notice.format(f'2026-01-{i:02}', i)}\n{licence.format('name' + 'abcdefghijkl'[i])}", None, 1)
            for i in range(1, 12)]
    odd = [(20, None, None, 1), (21, "", None, 1), (None, "a b c d e f", None, 1), (22, "The end", None, 1), (1, "other text", None, 1)]
    docs = spark.createDataFrame(rows + rows[:1] + odd, SCHEMA)
    got = cleaned(docs)
    assert len(got) == len(rows) + len(odd)
    assert got[rows[0][:2]] == rows[0][1]
    for row in rows[1:]:
        assert got[row[:2]] == row[1].split("\n")[0]
    for row in odd:
        assert got[row[:2]] == row[1]
    assert cleaned(docs, min_docs=12) == {k: k[1] for k in got}
    out = lines.drop_boilerplate(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert lines.drop_boilerplate(docs.limit(0)).count() == 0


def test_document_of_boilerplate_alone_is_left_out(spark):
    docs = spark.createDataFrame([(i, "all rights to this text are kept", None, 1) for i in range(12)], SCHEMA)
    assert [r.doc_id for r in lines.drop_boilerplate(docs).collect()] == [0]


def test_long_passages_need_fewer_documents(spark):
    # Made-up passages, each shared by documents that differ otherwise.
    passage = {n: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n)) for n in (8, 25, 60)}
    docs = spark.createDataFrame([(100 * n + i, f"own {'x' * i}\n{passage[n]}", None, 1) for n in passage for i in range(5)]
                                 + [(7000 + i, f"own {'y' * i}\nz {passage[60]}", None, 1) for i in range(2)], SCHEMA)
    kept = {doc_id: "\n" in text for (doc_id, _), text in cleaned(docs).items()}
    assert kept == {100 * n + i: n == 8 or i == 0 for n in passage for i in range(5)} | {7000: True, 7001: False}


def test_names_and_titles_vary_at_every_length(spark):
    # Made-up names and lines; the prose shares its first words and some others, but no template.
    name = lambda i, k: f"{chr(65 + i % 26)}{chr(97 + i // 26)}{'aeiou'[k]}n"
    byline = lambda i: f"Posted by {name(i, 0)} {name(i, 1)} in Local News"
    notice = lambda i: (f"This page by {name(i, 0)} {name(i, 1)} may be read and copied by all who keep this notice where it stands "
                        f"and name the source as {name(i, 2)} {name(i, 3)}")
    prose = lambda i: f"It was {name(i, 0)} {'who that'.split()[i % 2]} {'saw met led'.split()[i % 3]} {name(i, 1)} {'here there once twice again'.split()[i % 5]}"
    rows = [(i, f"own {'x' * i}\n{byline(i)}\n{notice(i)}\n{prose(i)}", None, 1) for i in range(120)]
    got = cleaned(spark.createDataFrame(rows, SCHEMA))
    for i, text, *_ in rows:
        assert got[i, text] == (text if i == 0 else f"own {'x' * i}\n{prose(i)}")
