"""Test the topology reports against hand-computed results. Auth tokens are synthetic."""

from tests.support.rows import make_log_line, make_messages


def make_upstream_messages(*edges: str) -> list:
    return make_messages(
        *(
            make_log_line(server_addr=src, upstream_addr=f"{dst}:80")
            for src, dst in edges
        )
    )


def test_primary_upstream_chain_ends_in_root_or_cycle(run_job):
    messages = make_upstream_messages("ab", "ac", "bo", "bz", "bz", "xx", "yx")
    assert run_job("upstream_chain_roots", access_log=messages) == [
        ("a", "b", "z", 2, "rooted"),
        ("b", "z", "z", 1, "rooted"),
        ("x", "x", None, None, "on_loop"),
        ("y", "x", None, None, "into_loop"),
    ]


def test_failure_reach_counts_diamond_dependent_once_and_excludes_origins(run_job):
    messages = make_upstream_messages("ab", "ac", "bd", "cd", "do", "dd")
    assert run_job("upstream_failure_reach", access_log=messages) == [
        ("b", 1, 1, 1, 200),
        ("c", 1, 1, 1, 200),
        ("d", 2, 3, 2, 400),
    ]


def test_origin_offload_counts_child_fetches_as_internal_and_only_misses_as_origin(
    run_job,
):
    edge_fields = {
        "server_addr": "edge",
        "upstream_addr": "parent:80",
        "remote_addr": "viewer",
    }
    parent_line = make_log_line(
        server_addr="parent", upstream_addr="origin:80", remote_addr="edge"
    )
    messages = make_messages(
        *[make_log_line(is_hit="HIT", **edge_fields)] * 3,
        make_log_line(is_hit="MISS", **edge_fields),
        parent_line,
    )
    assert run_job("origin_offload", access_log=messages) == [
        ("news", "2021-11-05", 400, 100, 100, 0.75)
    ]


def test_shared_tokens_link_clients_transitively(run_job):
    client_tokens = ["c1", "b1", "b2", "a2", "a3", "z4", "z-", "a-", "-4"]
    messages = make_messages(
        *(
            make_log_line(remote_addr=client, ant_auth_info=token)
            for client, token in client_tokens
        )
    )
    assert run_job("shared_token_rings", access_log=messages) == [
        ("a", "a", 3, 3, 2),
        ("b", "a", 3, 3, 2),
        ("c", "a", 3, 3, 1),
    ]
