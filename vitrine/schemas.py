"""Table schemas of the crawl inputs and the product store."""

from __future__ import annotations

COMPOSITION = "array<struct<part:string,material:string,percent:string>>"

META = (
    "struct<domain:string,localeLCID:string,alpha3Code:string,shopName:string,"
    "baseURL:string,url:string,insertDate:string>"
)
DATA = (
    "struct<name:string,color:string,sizes:array<string>,description:string,article:string,"
    f"sex:string,category:string,composition:{COMPOSITION},"
    "price:struct<price:double,currency:string>,"
    "images:struct<noBackgroundImageUrl:string,stockImageUrls:array<string>>>"
)
PRODUCT = f"id string, metaInformation {META}, data {DATA}, run_id bigint, shop string"

PAGE = "page_id bigint, run_id bigint, url string, fetched_at timestamp, http_status int, html string"
EXPORT = "line_no bigint, doc string"

TABLES = {
    "crawled_pages": PAGE,
    "late_pages": PAGE,
    "shop_settings": "setting_id bigint, body string, saved_at timestamp",
    "currency_tokens": "token string, currency string",
    "crawl_runs": "run_id bigint, setting_id bigint, started_at timestamp, "
                  "finished_at timestamp, state string",
    "stored_products": PRODUCT,
    "product_exports": EXPORT,
    "backup_exports": EXPORT,
    "visited_urls": "url string, run_id bigint, marked_at timestamp",
}
