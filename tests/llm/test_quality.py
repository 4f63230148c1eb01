import base64
import random
from pydoc_data.topics import topics

from terrasight.llm.quality import Bands, CompressionJudge, word_statistics

# Universal Declaration of Human Rights, first articles
RIGHTS = {
    "ru": "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства. Каждый человек должен обладать всеми правами и всеми свободами, провозглашенными настоящей Декларацией, без какого бы то ни было различия, как-то в отношении расы, цвета кожи, пола, языка, религии, политических или иных убеждений, национального или социального происхождения, имущественного, сословного или иного положения. Каждый человек имеет право на жизнь, на свободу и на личную неприкосновенность. Никто не должен содержаться в рабстве или в подневольном состоянии; рабство и работорговля запрещаются во всех их видах.",
    "hi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। सभी को इस घोषणा में सन्निहित सभी अधिकारों और आज़ादियों को प्राप्त करने का हक़ है और इस मामले में जाति, वर्ण, लिंग, भाषा, धर्म, राजनीति या अन्य विचार-प्रणाली, किसी देश या समाज विशेष में जन्म, सम्पत्ति या किसी प्रकार की अन्य मर्यादा आदि के कारण भेदभाव का विचार न किया जाएगा।",
    "zh": "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。人人有资格享有本宣言所载的一切权利和自由，不分种族、肤色、性别、语言、宗教、政治或其他见解、国籍或社会出身、财产、出生或其他身分等任何区别。并且不得因一人所属的国家或领土的政治的、行政的或者国际的地位之不同而有所区别，无论该领土是独立领土、托管领土、非自治领土或者处于其他任何主权受限制的情况之下。人人有权享有生命、自由和人身安全。任何人不得使为奴隶或奴役；一切形式的奴隶制度和奴隶买卖，均应予以禁止。",
}


def test_real_text_of_several_scripts_passes():
    judge = CompressionJudge(Bands())
    assert {k: judge(v) for k, v in RIGHTS.items() if not judge(v)[2]} == {}


def test_manual_pages_pass():
    judge = CompressionJudge(Bands())
    prose = {k: v for k, v in topics.items() if (s := word_statistics(v))[0] >= 50 and 2 * s[4] <= s[0]}
    rejected = [k for k, v in prose.items() if not judge(v)[2]]
    assert len(prose) > 60 and len(rejected) <= 3, rejected  # tables and lists of operators


def test_encoded_and_repetitive_text_fails():
    judge, r = CompressionJudge(Bands()), random.Random(3)
    for size in (300, 1_000, 5_000, 50_000):
        assert not judge(base64.encodebytes(r.randbytes(size)).decode())[2]
        for text in RIGHTS.values():
            assert not judge(text[:60] * (size // 20))[2]
    assert judge("")[2] and judge("short")[2]


def test_statistics_of_a_very_long_text():
    words = [f"w{i * i % 997}" for i in range(400_000)]
    assert word_statistics(" ".join(words))[0] == len(words)
