"""Odd texts for the operators' tests, all made up."""

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a b", "\ta\n\n b\r\x0b c ", "don't isn't 's ''s can'tsay",
    "<|endoftext|>x a<|startoftext|> y", "É ÉCOLE éa ǅ İstanbul Σας ΑΣ ß", "y z\x1cq\x85w 123 ½²ª",
    "<p>&amp;</p>", "😀😀 a\u200db 中文字 中 文", "ﬁ ŀ", "a\u0300bc \u0301", "foo_bar <| x |>",
    "a a a a a a", "x y z\nx y z\n\nx y z", "w " * 5000, "one two three four five six " * 40,
    "one two three four five six " * 40,
]
