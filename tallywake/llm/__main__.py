"""CLI entry point that exposes the corpus reports as jobs for the ``run`` command."""

from tallywake.cli import main
from tallywake.llm.decontamination import contamination_report
from tallywake.llm.jaccard_join import near_duplicate_report
from tallywake.llm.licenses import license_report
from tallywake.llm.line_dedup import line_dedup_report
from tallywake.llm.mixing import source_mix
from tallywake.llm.quality_classifier import quality_scores
from tallywake.llm.quality_rules import quality_rule_verdicts
from tallywake.llm.substring_dedup import substring_dedup_report
from tallywake.llm.token_records import token_record_digests
from tallywake.llm.toxicity import toxicity_scores

REPORTS = {
    report.__name__: report
    for report in (
        quality_rule_verdicts,
        quality_scores,
        toxicity_scores,
        license_report,
        contamination_report,
        line_dedup_report,
        substring_dedup_report,
        near_duplicate_report,
        source_mix,
        token_record_digests,
    )
}

if __name__ == "__main__":
    main(jobs=REPORTS)
