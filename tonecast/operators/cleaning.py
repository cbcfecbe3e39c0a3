"""The cleaning chain as an MLlib ``Transformer``.

Putting cleaning inside the fitted ``PipelineModel`` makes training and
scoring agree by construction: new text goes through exactly the steps the
training corpus went through, and a saved model carries its stop lists.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.functions.text import clean_text, corpus_tokens, drop_listed_tokens, tokenize_whitespace


class ReviewCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Raw text in, cleaned tokens out.

    Applies the full cleaning chain (lower case, valid Unicode, tags,
    punctuation, white space, digits, stop words, short words and, unless
    switched off, Porter stemming), then splits the result at spaces and
    drops markup terms. With ``cleaning`` off, the unchanged text is only
    lower-cased and split at white space, and markup terms dropped. Null text
    counts as empty text.
    """

    stopWords = Param(Params._dummy(), "stopWords", "words removed while cleaning",
                      typeConverter=TypeConverters.toListString)
    markupWords = Param(Params._dummy(), "markupWords", "tokens removed after cleaning",
                        typeConverter=TypeConverters.toListString)
    minLength = Param(Params._dummy(), "minLength", "shortest word kept, in code points",
                      typeConverter=TypeConverters.toInt)
    stem = Param(Params._dummy(), "stem", "whether to Porter-stem words",
                 typeConverter=TypeConverters.toBoolean)
    cleaning = Param(Params._dummy(), "cleaning", "whether to clean the text before splitting it",
                     typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol="review", outputCol="tokens", stopWords=None,
                 markupWords=None, minLength=3, stem=True, cleaning=True):
        super().__init__()
        self._setDefault(inputCol="review", outputCol="tokens", stopWords=[], markupWords=[],
                         minLength=3, stem=True, cleaning=True)
        self._set(**self._input_kwargs)

    def tokens(self, text: Column) -> Column:
        """The transformer's output expression for a text column."""
        text = F.coalesce(text, F.lit(""))
        if not self.getOrDefault(self.cleaning):
            return drop_listed_tokens(tokenize_whitespace(text), self.getOrDefault(self.markupWords))
        cleaned = clean_text(
            text,
            self.getOrDefault(self.stopWords),
            self.getOrDefault(self.minLength),
            self.getOrDefault(self.stem),
        )
        return corpus_tokens(cleaned, self.getOrDefault(self.markupWords))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self.tokens(F.col(self.getInputCol())))
