import random

from tests.support import assert_rows_equal, append_input_segment, frame, page
from tillflow.operators.segmentation import segment
from tillflow.queries.statistics import (
    dictionary_keyword_stats,
    segmented_keyword_stats,
)


def segment_by_longest_match(text, vocabulary):
    words, unmatched = [], ""
    while text:
        longest_match = max(
            (word for word in vocabulary if text.startswith(word)), key=len, default=""
        )
        if longest_match:
            words, unmatched = [*words, unmatched, longest_match], ""
        else:
            unmatched += text[0]
        text = text[len(longest_match) or 1 :]
    return [word for word in (*words, unmatched) if word]


def test_segmentation_equals_forward_maximum_matching(spark):
    rng = random.Random(1)
    vocabulary = {
        "".join(rng.choices("山水火𠀀", k=rng.randint(2, 4))) for _ in range(12)
    }
    texts = [
        "".join(rng.choices("山水火𠀀木", k=rng.randrange(15))) for _ in range(200)
    ] + [None]
    actual_df = segment(
        frame(spark, "n int, text string", enumerate(texts)),
        "text",
        frame(spark, "word string", zip(vocabulary)),
    )
    assert_rows_equal(
        actual_df,
        [
            (n, word)
            for n, text in enumerate(texts)
            for word in segment_by_longest_match(text, vocabulary)
        ],
    )


def test_searches_are_segmented_using_product_name_vocabulary(spark, tmp_path):
    searches = ["Acme新款运动鞋", "运动鞋 42", "超级运动"]
    pages = [
        page(seq, 0, page_id="good_list", item_type="keyword", item=text)
        for seq, text in enumerate(searches)
    ]
    skus = [
        {"id": 1, "sku_name": "Acme 运动鞋 新款"},
        {"id": 2, "sku_name": "运动 bag"},
        {"id": 3},
    ]
    counts_df = segmented_keyword_stats(
        spark, append_input_segment(tmp_path, page_log=pages, sku_info=skus)
    )
    assert_rows_equal(
        counts_df.select("keyword", "ct"),
        {"acme": 1, "新款": 1, "运动鞋": 2, "42": 1, "超级": 1, "运动": 1}.items(),
    )


def test_searches_are_segmented_using_valid_dictionary_words(spark, tmp_path):
    searches = [
        page(seq, 0, item=text)
        for seq, text in enumerate(["新款运动鞋4K", "运动，新款", "！", "", None])
    ]
    words = [
        {"id": n, "word": word}
        for n, word in enumerate(
            [" 运动鞋\u3000", "运动", "运动", "新款", "款运x", "", None]
        )
    ]
    counts_df = dictionary_keyword_stats(
        spark, append_input_segment(tmp_path, search_log=searches, word_list=words)
    )
    assert_rows_equal(
        counts_df.select("keyword", "ct"),
        {"新款": 2, "运动鞋": 1, "4k": 1, "运动": 1}.items(),
    )
