import pytest
from tokenizers import Tokenizer

from rollbook.llm.vocabulary import read_tokenizer


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps a full text to token IDs using `tokenizers`."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_documents(spark, sample):
    return spark.read.parquet(f"{sample}/documents.parquet").orderBy("doc_id").collect()
