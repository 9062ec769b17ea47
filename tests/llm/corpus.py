"""Small invented documents, odd ones included, that the corpus tests share."""

import random

COLUMNS = "doc_id long, text string, lang string, hash string, bits long, code int, spans string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(words))


def odd_documents(spark):
    """Nulls, empty and white texts, repeated rows, copies, near copies, a long text, clashing column names."""
    rng = random.Random(7)
    base, passage = sentence(rng, 400), sentence(rng, 60)
    texts = {
        1: None, 2: "", 3: " \n\t ", 4: "a", 5: base, 6: base, 7: base + " tail", 8: "Ünï çödé 漢字 😀 don't",
        9: sentence(rng, 30) + "\n" + passage + "\n" + sentence(rng, 30), 10: passage + " " + sentence(rng, 25),
        11: sentence(rng, 20_000), 12: "x" * 5000, 13: "no no " * 200, 14: "12 34 <|endoftext|> ## $$",
    }
    rows = [(k, t, "en" if k % 2 else None, "h", 1, 2, "s") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[4], rows[0]], COLUMNS)


def texts_of(docs) -> list[tuple[int, str]]:
    return sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
