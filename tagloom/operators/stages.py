"""Spark ML stages for the steps of the search job.

The stages can be chained in a ``pyspark.ml.Pipeline`` or ``PipelineModel``, with custom
``Transformer`` stages inserted between them.
"""

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators import curation, search, tags, training_set
from tagloom.sources.storage import materialize
from tagloom.sources.tables import read_table


def param(name: str, doc: str, converter=TypeConverters.toString) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable transformers configured through keyword arguments."""

    defaults: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)


class SearchCatalog(Stage):
    """Runs queries against the image catalog and returns result pages."""

    inputDir = param("inputDir", "folder that holds the image_index table")
    imageType = param("imageType", "the type of image to find")
    maxPages = param("maxPages", "most pages to ask of one query", TypeConverters.toInt)
    defaults = {"imageType": search.PHOTO, "maxPages": None}

    def _transform(self, queries: DataFrame) -> DataFrame:
        return search.search_pages(
            queries,
            read_table(
                queries.sparkSession, self.getOrDefault(self.inputDir), "image_index"
            ),
            image_type=self.getOrDefault(self.imageType),
            max_pages=self.getOrDefault(self.maxPages),
        )


class LabelHits(Stage):
    """Flattens result pages into one labelled row per hit."""

    label = param("label", "one tag for all hits, in place of each query's own")
    defaults = {"label": None}

    def _transform(self, pages: DataFrame) -> DataFrame:
        hits = search.flatten_hits(pages)
        label = self.getOrDefault(self.label)
        return hits if label is None else curation.attach_label(hits, label)


class CapPerTag(Stage):
    """Keeps the first ``cap`` hits for each tag."""

    cap = param("cap", "most hits to keep per tag", TypeConverters.toInt)
    defaults = {"cap": curation.HITS_PER_TAG}

    def _transform(self, hits: DataFrame) -> DataFrame:
        return curation.cap_per_tag(hits, self.getOrDefault(self.cap))


class DropIncomplete(Stage):
    """Drops rows with a missing value in any required column."""

    columns = param(
        "columns", "columns that must not be null", TypeConverters.toListString
    )
    defaults = {"columns": ["url"]}

    def _transform(self, hits: DataFrame) -> DataFrame:
        return curation.drop_incomplete(hits, self.getOrDefault(self.columns))


class RewriteUrls(Stage):
    """Replaces one domain with another in each URL."""

    oldCol = param("oldCol", "column with the text to replace")
    newCol = param("newCol", "column with its replacement")
    defaults = {"oldCol": "shop_domain", "newCol": "asset_domain"}

    def _transform(self, hits: DataFrame) -> DataFrame:
        old_col = self.getOrDefault(self.oldCol)
        new_col = self.getOrDefault(self.newCol)
        return curation.rewrite_urls(hits, old_col, new_col)


class StoreExamples(Stage):
    """Adds examples and their tags to the stored training set and returns the input unchanged."""

    inputDir = param("inputDir", "folder that holds the project_tags table")
    outputDir = param(
        "outputDir", "folder of the growing project_tags and training_set"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        df = materialize(df, "examples")
        output_dir = self.getOrDefault(self.outputDir)
        existing_tags = read_table(
            df.sparkSession, self.getOrDefault(self.inputDir), "project_tags"
        )
        examples = df.select(*curation.EXAMPLE_KEY).dropna().distinct()
        registry = tags.register_tags(
            examples, existing_tags, f"{output_dir}/project_tags"
        )
        training_set.store_named_examples(
            examples, registry, f"{output_dir}/training_set"
        )
        return df


class DedupeUrls(Stage):
    """Deduplicates hits to one row per project and URL, with its ``tag_names``."""

    keep = param("keep", "'last' for the tag of the last query, 'all' for every tag")
    defaults = {"keep": "last"}

    def _transform(self, hits: DataFrame) -> DataFrame:
        keep = self.getOrDefault(self.keep)
        if keep == "all":
            return curation.collect_labels_per_url(hits)
        if keep == "last":
            deduplicated = curation.keep_last_label(hits)
            return deduplicated.select(
                "project", "url", F.array("tag_name").alias("tag_names")
            )
        raise ValueError(f"keep must be 'last' or 'all', not {keep!r}")
