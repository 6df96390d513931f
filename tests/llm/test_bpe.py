import os
import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silvertide.llm import bpe
from tests.llm.conftest import ODD


def test_ids_and_text_equal_the_tokenizer_library(documents):
    random.seed(2)
    bits = ["a", "aa", "The", " ", "\n", "\x1c", "\x85", "\xa0", "İ", "Σ", "ß", "e\u0301", "é", "<|endoftext|>", "<|", "'s", "'ll", "9",
            "½", "漢字", "हिन्दी", "👍🏽", "_", "--", "\x00", "\u200b", "ǅ", *map(chr, range(0xA0, 0x250))]
    texts = ODD + ["".join(random.choices(bits, k=random.randint(0, 60))) for _ in range(600)] + ["a" * 4000, "the" * 500]
    definition = bpe.word_bpe()
    coded = documents(texts).withColumn("ids", bpe.encode(F.col("text"), definition))
    rows = coded.select("doc_id", "ids", bpe.decode(F.col("ids"), definition).alias("back"),
                        bpe.round_trip(F.col("text"), definition).alias("trip")).orderBy("doc_id").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row, known in zip(rows, library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert row.ids == known.ids
        assert row.back == library.decode(known.ids, skip_special_tokens=False)
        assert tuple(row.trip) == (len(known.ids), sha256(np.array(known.ids, "<u4").tobytes()).hexdigest(),
                                   sha256(row.back.encode()).hexdigest())
    assert coded.limit(0).count() == 0
