"""Rows with the oddities that every corpus operator must take."""


def alternating_word(first: str, second: str) -> str:
    """A word of 1,024 letters in the Thue-Morse pattern, which polynomial hashes modulo 2**64 can't tell from its reverse."""
    return "".join((first, second)[i.bit_count() % 2] for i in range(1024))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, bucket int, part int"


def odd_documents(spark):
    """Nulls, empty and blank texts, repeats, unusual characters, one long text and clashing column names."""
    passage = " ".join(f"shared{i % 7} passage{i}" for i in range(40))
    texts = ["One two three four five six.", "one  two three\tfour five six.", None, "", "  \n\t ", "a", "a b c d",
             "Ünïcode ΟΔΟΣ Σ ﬁ İstanbul 中文字符   x y é 'sun it's they'll 12345 <|endoftext|> z",
             passage, passage + " end", "Start " + passage, "x" * 30_000, "ab " * 20_000, "\x1c\x1d \x85 z\x00q",
             "line\nline\n\nline\r\nmenu | home | about\n  two\n\n three  \n", "ΣΑΣ!! 'S 'Re a's'b ... --- ''' $$$ 1,000.50",
             alternating_word("a", "b"), alternating_word("b", "a")]
    rows = [(i * 3 % 19, t, None if i % 4 == 0 else "en", "web", i, "w", i % 2, 1) for i, t in enumerate(texts)]
    rows += [rows[0], rows[8], (None, "no id here", None, None, None, None, None, None), (None, None, *[None] * 6)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
