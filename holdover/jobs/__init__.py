"""Jobs that read from sources and write to tables or sinks.

A batch job runs when it is called. A streaming job is returned unstarted: ``start`` runs it indefinitely,
``catch_up`` processes the currently available input, and ``finish`` runs a bounded input to completion. Its
``work_folder`` stores the checkpoint, state and side tables; reuse the same folder to resume the job.
"""
