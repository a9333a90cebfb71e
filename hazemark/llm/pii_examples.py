"""Synthetic labelled sentences for bootstrapping a PII model when no annotated data is available.

Every value is generated from a template and a hash, so no real personal data is used. A model trained on
these examples learns only the listed formats and cues; annotated text from the target corpus will improve it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    split,
    substring,
    transform,
    when,
)

from hazemark.llm.pii_candidates import (
    NEGATIVE_CUES,
    CUES,
    passes_iban_check,
    passes_luhn,
)

# Template placeholders: # is a digit, % a hex digit, ~ a letter, ? a card check digit and ?? the IBAN check digits.
# These formats are PII in any context, unless preceded by a negative cue.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~ [at] ~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~~.org",
        "~~~~~## at ~~~~ dot net",
        "~~~~~~ @ ~~~~.de",
    ),
    "ip": (
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
        "2a0%:%%%%::%%%:%%%%",
        "fe80::%%%%:%%%%:%%%%",
    ),
    "card": (
        "4### #### #### ###?",
        "5###-####-####-###?",
        "37## ###### ####?",
        "34############?",
        "4###.####.####.###?",
        "4##############?",
        "5##############?",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "0# ## ## ## ##",
        "0## #### ####",
        "(0##) #### ####",
        "+## ###/#######",
    ),
    "iban": (
        "DE?? #### #### #### #### ##",
        "FR?? #### #### #### #### #### ###",
        "ES??####################",
    ),
    "ssn": ("1##-#1-###1", "5##-2#-3###"),
}
# These formats are PII only when preceded by a matching cue.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~ at ~~~~~~.com",),
    "phone": ("##########", "### ### ###", "###-####", "0##########", "### ## ## ##"),
    "ssn": ("2###1###1", "4## 1# 2###"),
    "birthdate": ("19##-0#-1#", "1#/0#/19##", "2#.1#.200#", "#/#/19##"),
}
# Hard negatives: formats that resemble PII but are not.
_NEGATIVE_TEMPLATES = (
    "################",
    "#############",
    "#### #### #### ####",
    "####################",
    "3##.###.9##.##",
    "#.##.#",
    "1##.1#.#.1##",
    "##:##:##",
    "%%:%%:%%:%%:%%:%%",
    "19##-20##",
    "#.########",
    "#####.##",
    "## ### ###.##",
    "978-#-###-#####-#",
    "%%%%########%%%%#########%%%a",
    "AB## #### #### ####",
    "##",
    "####",
    "#####",
    "#, #-##, ###",
)

_PREFIX_TEMPLATES = (
    "",
    "~~~~ ~~ ",
    "~~~~~.\n",
    "~~ ~~~~~~, ",
    "~~~ | ",
    "~~~~ (",
    "~~ #### ~~~ ",
    "~~~ 1##.1#.#.1# ",
)
_CUE_SEPARATORS = (" ", ": ", " is ", " no. ", " number ", " ~~ ~~ ")
_SUFFIX_TEMPLATES = (
    "",
    ".",
    " ~~~~ ~~~",
    ", ~~~~~",
    ".\n~~~~",
    " | ~~~",
    ") ~~",
    "!! ~~~",
    " ~~ ####",
    " ##/##",
    " ################",
)


def generate_synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate `count` rows of `text` and labelled `spans`, split evenly between positive, negative and no cue."""
    template_specs = [
        f"{kind}\t{is_unambiguous}\t{template}"
        for is_unambiguous, templates_by_kind in (
            (True, _UNAMBIGUOUS_TEMPLATES),
            (False, _AMBIGUOUS_TEMPLATES),
        )
        for kind, templates in templates_by_kind.items()
        for template in templates
    ] + [f"\t{False}\t{template}" for template in _NEGATIVE_TEMPLATES]
    sampled_df = spark.range(count, numPartitions=4).withColumn(
        "choice", split(_choose_by_hash(template_specs, "shape"), "\t")
    )
    sampled_df = sampled_df.selectExpr(
        "id",
        "choice[0] as kind",
        "boolean(choice[1]) as evident",
        "choice[2] as shape",
        "array('cue', 'counter-cue', 'none')[id % 3] as setting",
    )
    # Hard negatives draw a cue from any kind, so the model does not learn that a cue alone implies PII.
    positive_cue = coalesce(
        *[
            when(col("kind") == kind, _choose_by_hash(cues, "cue"))
            for kind, cues in CUES.items()
        ],
        _choose_by_hash([cue for cues in CUES.values() for cue in cues], "cue"),
    )
    cue_type = col("setting")
    cue = when(cue_type == "cue", positive_cue).when(
        cue_type == "counter-cue", _choose_by_hash(NEGATIVE_CUES, "cue")
    )
    prefix = concat_ws(
        "",
        _choose_by_hash(_PREFIX_TEMPLATES, "opening"),
        concat(cue, _choose_by_hash(_CUE_SEPARATORS, "link")),
    )
    filled_df = sampled_df.withColumns(
        {
            "before": _fill_template(prefix),
            "value": _fill_template(col("shape")),
            "after": _fill_template(_choose_by_hash(_SUFFIX_TEMPLATES, "closing")),
        }
    )
    return filled_df.withColumn("value", _with_check_digits(col("value"))).selectExpr(
        "concat(before, value, after) as text",
        """if(
            kind != '' and (setting = 'cue' or setting = 'none' and evident),
            array(named_struct('kind', kind, 'start', length(before), 'end', length(before) + length(value))),
            array()
        ) as spans""",
    )


def _choose_by_hash(options: Sequence[str], salt: str) -> Column:
    return lit(list(options))[pmod(F.hash("id", lit(salt)), len(options))]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        def sample_char(alphabet: str) -> Column:
            return substring(
                lit(alphabet), pmod(F.hash("id", template, index), len(alphabet)) + 1, 1
            )

        return (
            when(char == "#", sample_char("0123456789"))
            .when(char == "%", sample_char("0123456789abcdef"))
            .when(char == "~", sample_char("abcdefghijklmnopqrstuvwxyz"))
            .otherwise(char)
        )

    return array_join(transform(split(template, ""), fill_placeholder), "")


def _with_check_digits(value: Column) -> Column:
    def find_first_valid(
        placeholder: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        def substitute_digits(number: Column) -> Column:
            return replace(
                value,
                lit(placeholder),
                lpad(number.cast("string"), len(placeholder), "0"),
            )

        return F.filter(
            transform(
                sequence(lit(0), lit(10 ** len(placeholder) - 1)), substitute_digits
            ),
            is_valid,
        )[0]

    return (
        when(value.contains("??"), find_first_valid("??", passes_iban_check))
        .when(value.contains("?"), find_first_valid("?", passes_luhn))
        .otherwise(value)
    )
