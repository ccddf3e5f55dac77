"""Fetching asset files named by a manifest, and signing their URLs first.

``fetch`` copies each manifest row's URL to ``{folder}/{path}`` inside the
executors.  A file that already exists with bytes is skipped; any reply but 200
is a failure; the body is streamed to a temporary sibling and renamed into place
only when complete, so an interrupted fetch never leaves a partial file under the
final name.  Every row yields a status row (done, skipped, failed) instead of an
exception, so one bad URL never stops the others.  ``max_workers`` bounds how
many fetches run at once across the cluster.

``sign`` replaces each asset URL's query string with a fresh expiry and a keyed
SHA-256 signature of the URL path and expiry, as a catalog's signing hook does
before assets are read.  It is computed with built-in functions only.
"""

from __future__ import annotations

import os
import shutil
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.rasters import local_path

FETCH_SCHEMA = "href string, path string, status string, bytes long, error string"

_CHUNK = 1 << 20


def fetch_one(href: str, target: str, timeout: float = 60.0) -> tuple[str, int | None, str | None]:
    """Copy one URL to ``target``; returns (status, bytes, error)."""
    if href is None:
        return "failed", None, "no URL"
    if os.path.exists(target) and os.path.getsize(target) > 0:
        return "skipped", os.path.getsize(target), None
    os.makedirs(os.path.dirname(target) or ".", exist_ok=True)
    tmp = f"{target}.{uuid.uuid4().hex}.part"
    try:
        with urllib.request.urlopen(href, timeout=timeout) as resp:
            code = getattr(resp, "status", None)
            if code is not None and href.startswith(("http:", "https:")) and code != 200:
                return "failed", None, f"HTTP {code}"
            with open(tmp, "wb") as out:
                shutil.copyfileobj(resp, out, _CHUNK)
        size = os.path.getsize(tmp)
        os.replace(tmp, target)
        return "done", size, None
    except urllib.error.HTTPError as e:
        return "failed", None, f"HTTP {e.code}"
    except (urllib.error.URLError, OSError, ValueError) as e:
        return "failed", None, f"{type(e).__name__}: {e}"
    finally:
        if os.path.exists(tmp):
            os.remove(tmp)


def _fetch_batches(folder: str, timeout: float):
    base = local_path(folder).rstrip("/")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for href, path in zip(pdf["href"], pdf["path"]):
                status, size, err = fetch_one(href, f"{base}/{path}", timeout)
                rows.append((href, path, status, size, err))
            yield pd.DataFrame(rows, columns=["href", "path", "status", "bytes", "error"])
    return run


def fetch(manifest: DataFrame, folder: str, max_workers: int = 40, timeout: float = 60.0) -> DataFrame:
    """Fetch every ``(href, path)`` of ``manifest`` into ``folder``; one status row each.

    Rows repeating a path are fetched once.  ``folder`` must be shared storage
    mounted on every executor.
    """
    m = manifest.select("href", "path").dropDuplicates(["path"]).repartition(max_workers, "path")
    return m.mapInPandas(_fetch_batches(folder, timeout), FETCH_SCHEMA)


def signature(key: str, path, expiry) -> F.Column:
    """Keyed SHA-256 of ``path`` and ``expiry``: sha256(key : sha256(key : path : expiry))."""
    inner = F.sha2(F.concat_ws(":", F.lit(key), path, expiry), 256)
    return F.sha2(F.concat_ws(":", F.lit(key), inner), 256)


def sign(assets: DataFrame, key: str, expires_at, href: str = "href") -> DataFrame:
    """Assets with ``href`` re-signed: old query string dropped, ``se`` and ``sig`` added.

    ``expires_at`` is a timestamp column or literal; the signature binds the URL
    path to it, so a URL cannot be reused past its expiry or for another file.
    """
    base = F.regexp_replace(F.col(href), r"\?.*$", "")
    se = F.date_format(expires_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    signed = F.concat(base, F.lit("?se="), se, F.lit("&sig="), signature(key, base, se))
    return assets.withColumns({href: F.when(F.col(href).isNotNull(), signed), "expires_at": se})
