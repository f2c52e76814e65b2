"""Build the comment API requests for a run."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urljoin, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.members import with_metadata_fields
from voxmart.sources.comments import COMMENT_MAPPING
from voxmart.sources.endpoints import CLIENT_NAME, TIMEOUT_SECONDS

POST_ID_PLACEHOLDER = "{post_id}"


@dataclass(frozen=True)
class CommentApiConfig:
    """Connection settings for the comment API.

    Attributes:
        base_url: Absolute URL that endpoints are resolved against, per RFC 3986.
        post_endpoint: Endpoint template for a post's comments, with a `{post_id}` placeholder.
        client_name: Sent as the User-Agent header.
    """

    base_url: str
    post_endpoint: str = f"comments?postId={POST_ID_PLACEHOLDER}"
    client_name: str = CLIENT_NAME
    timeout_seconds: float = TIMEOUT_SECONDS

    def __post_init__(self):
        parsed_url = urlsplit(self.base_url)
        if parsed_url.scheme not in ("http", "https") or not parsed_url.hostname:
            raise ValueError(
                f"the base address must be an absolute HTTP address, not {self.base_url!r}"
            )

    def resolve(self, endpoint: str) -> str:
        return urljoin(self.base_url, endpoint)


def build_post_requests(
    staged_df: DataFrame, api_config: CommentApiConfig
) -> DataFrame:
    """Build one request per post referenced by staged comments, as input to `endpoints.number_endpoints`.

    Post IDs contain only digits, so the endpoint template can be resolved once and reused for every post.
    """
    comments_df = staged_df.filter(F.col("source_name") == COMMENT_MAPPING.name).select(
        "metadata"
    )
    posts_df = (
        with_metadata_fields(comments_df, "postId", trimmed=True)
        .filter(r"postId RLIKE r'\A[0-9]+\z'")
        .select("postId")
    )
    return posts_df.distinct().select(
        F.col("postId").alias("post_id"),
        F.replace(
            F.lit(api_config.post_endpoint), F.lit(POST_ID_PLACEHOLDER), "postId"
        ).alias("endpoint"),
        F.replace(
            F.lit(api_config.resolve(api_config.post_endpoint)),
            F.lit(POST_ID_PLACEHOLDER),
            "postId",
        ).alias("url"),
        F.lit("GET").alias("method"),
        F.lit(api_config.timeout_seconds).alias("timeout_seconds"),
        F.lit(api_config.client_name).alias("user_agent"),
    )
