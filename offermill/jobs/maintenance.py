"""Image store maintenance and the weekly idle supplier report."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from offermill.operators.distribution import AdaptiveLookup
from offermill.operators.messages import extract_feed_images
from offermill.operators.pictures import (
    summarize_cleanup,
    plan_cleanup,
    plan_guarded_cleanup,
    protect_indexed_images,
    explode_images,
)
from offermill.operators.suppliers import build_idle_digest, idle_suppliers
from offermill.policy import UPLOAD_GRACE_PERIOD
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.warehouse import MART, PICTURE_INDEX, Warehouse
from offermill.workspace import checkpointed


def execute_cleanup_plan(image_store: PictureFolder, plan: DataFrame) -> DataFrame:
    """Delete a cleanup plan's `deletable` files and return the plan with updated outcomes.

    If this run did not create the image store, nothing is deleted and the files stay `deletable`.
    """
    plan = checkpointed(plan)
    if not image_store.may_delete:
        return plan
    delete_results = image_store.delete_images(
        plan.filter("outcome = 'deletable'").drop("outcome")
    )
    return plan.filter("outcome != 'deletable'").unionByName(delete_results)


def clean_up_images(image_store: PictureFolder, index: DataFrame) -> DataFrame:
    """Clean up images based only on the image index and return each file with its `outcome`."""
    return execute_cleanup_plan(
        image_store, plan_cleanup(image_store.list_images(), index)
    )


def clean_up_images_guarded(
    folder: PictureFolder,
    mart: DataFrame,
    now: datetime | None = None,
    grace: timedelta = UPLOAD_GRACE_PERIOD,
    upload_times: DataFrame | None = None,
) -> DataFrame:
    """Clean up unreferenced images older than the grace period and return each file's `outcome`.

    `upload_times` overrides `modified_at` by `image_name` for files whose mtime was lost in a copy.
    """
    files = folder.list_images()
    if upload_times is not None:
        mtime_overrides = upload_times.selectExpr(
            "image_name", "modified_at AS uploaded_at"
        )
        files = files.join(mtime_overrides, "image_name", "left").selectExpr(
            "image_name", "n_bytes", "coalesce(uploaded_at, modified_at) AS modified_at"
        )
    return execute_cleanup_plan(
        folder, plan_guarded_cleanup(files, explode_images(mart), now, grace)
    )


def clean_up_during_ingest(
    folder: PictureFolder,
    warehouse: Warehouse,
    now: datetime | None = None,
    grace: timedelta = UPLOAD_GRACE_PERIOD,
) -> DataFrame:
    """Run a guarded cleanup that is safe during ingest and return each file's `outcome`.

    The slow file listing runs concurrently with ingest. Planning and deletion hold the warehouse
    lease, since a load could otherwise reference an old file just before it is deleted.
    Indexed images are also retained because ingest would not re-upload them.
    """
    files = folder.list_images()
    with warehouse.lease():
        live_images = explode_images(warehouse.scan(MART, ["image_paths"]))
        plan = plan_guarded_cleanup(files, live_images, now, grace)
        return execute_cleanup_plan(
            folder, protect_indexed_images(plan, warehouse.read(PICTURE_INDEX))
        )


def write_idle_report(
    mart: DataFrame, folder: str, now: datetime | None = None
) -> DataFrame:
    """Write the idle supplier HTML report as one file in a new `folder` and return the digest."""
    digest = checkpointed(build_idle_digest(idle_suppliers(mart, now)))
    digest.select("html").write.text(folder)
    return digest


def run_weekly(
    folder: PictureFolder,
    index: DataFrame,
    mart: DataFrame,
    report_dir: str,
    now: datetime | None = None,
    guarded: bool = False,
) -> DataFrame:
    """Run the weekly image cleanup, then report idle suppliers even if the cleanup failed.

    Writes the report to `<report_dir>/idle_suppliers` and the paths of files pending deletion to
    `<report_dir>/deletable`. Returns a single row of summary counts.
    """
    try:
        files = folder.list_images()
        if guarded:
            plan = protect_indexed_images(
                plan_guarded_cleanup(files, explode_images(mart), now), index
            )
        else:
            plan = plan_cleanup(files, index)
        outcomes = execute_cleanup_plan(folder, plan)
        pending_deletes = outcomes.filter("outcome IN ('deletable', 'failed')")
        folder.paths(pending_deletes).write.text(f"{report_dir}/deletable")
    finally:
        digest = write_idle_report(mart, f"{report_dir}/idle_suppliers", now)
    return summarize_cleanup(outcomes).withColumn(
        "n_idle", digest.select("n_idle").scalar()
    )


def restore_images(
    folder: PictureFolder, requested: DataFrame, messages: DataFrame
) -> DataFrame:
    """Restore the `requested` images found in `messages`, adding `restored` and `n_bytes` columns."""
    image_names = AdaptiveLookup(requested)
    matched = image_names.join_to(
        extract_feed_images(messages), ["image_name"], "left_semi"
    )
    deduplicated = matched.select("image_name", "content").dropDuplicates(
        ["image_name"]
    )
    written = folder.write_images(deduplicated)
    return image_names.table.join(written, "image_name", "left").selectExpr(
        *requested.columns, "n_bytes IS NOT NULL AS restored", "n_bytes"
    )
