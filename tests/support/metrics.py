"""Helpers for inspecting scans and shuffles in a query's executed plan."""


def count_scanned_rows(df, directory):
    """Run a query and count the rows output by its Parquet scans under a directory."""
    df.collect()
    scans = [
        node
        for node in _iter_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    matching_scans = [
        scan
        for scan in scans
        if directory in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def count_shuffled_rows(df):
    """Run a query and count the shuffle records written."""
    df.collect()
    exchanges = [node for node in _iter_plan_nodes(df) if node.nodeName() == "Exchange"]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def get_shuffled_columns(df):
    """Run a query and return the column names of each shuffle exchange."""
    df.collect()
    exchanges = [node for node in _iter_plan_nodes(df) if node.nodeName() == "Exchange"]
    return [list(node.schema().fieldNames()) for node in exchanges]


def _iter_plan_nodes(df):
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
