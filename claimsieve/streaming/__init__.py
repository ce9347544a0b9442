"""Streaming checks that run on daily uploads as they arrive, before payouts are made.

Claims can arrive weeks late and must never be dropped, so these streams do not use watermarks. Each function
returns a stream writer; run it with a checkpoint using `arrivals.start` or `arrivals.catch_up`.
"""
