from hearthmark.cli import build_parser, main
from hearthmark.llm.chat_format import TURN_START
from hearthmark.llm.jobs import JOBS
from tests.helpers import read_pandas, to_pandas


def run_cli_job(spark, job_name, data_dir, output_dir):
    main(
        [job_name, "--data-dir", data_dir, "--result-dir", f"{output_dir}/result"], JOBS
    )
    return to_pandas(spark.read.parquet(f"{output_dir}/result"))


def test_help_lists_every_job():
    help_text = build_parser(JOBS).format_help()
    assert len(JOBS) == 10 and all(name in help_text for name in JOBS)


def test_tokenizing_jobs_accept_tokenizer_dir():
    args = ["packed_pieces", "--data-dir", "in", "--tokenizer-dir", "vocabularies"]
    assert build_parser(JOBS).parse_args(args).tokenizer_dir == "vocabularies"


def test_formatted_conversations_include_all_turns(spark, small_data, tmp_path):
    result = run_cli_job(spark, "formatted_conversations", small_data, tmp_path)
    n_turns = {
        row.conv_id: row.formatted.count(TURN_START) for row in result.itertuples()
    }
    assert (
        n_turns
        == read_pandas(small_data, "conversations").groupby("conv_id").size().to_dict()
    )


def test_fingerprints_cover_all_documents_and_match_for_duplicates(
    spark, small_data, tmp_path
):
    docs = read_pandas(small_data, "documents")
    result = run_cli_job(spark, "document_fingerprints", small_data, tmp_path).merge(
        docs
    )
    assert len(result) == len(docs)
    assert (result.groupby("text")["fingerprint"].nunique() == 1).all()
    assert result["fingerprint"].nunique() > 0.9 * docs["text"].nunique()
