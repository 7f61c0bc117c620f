"""The network that judges long tokens, without Spark."""

from __future__ import annotations

import numpy as np

from shopflow.llm.secret_network import WIDTH, learn_once, levels, untrained_network


def test_a_part_may_hold_no_findings():
    network, none = untrained_network(), np.empty((0, WIDTH), dtype=np.int64)
    before = network.parameters().copy()
    learn_once(network, none, np.empty(0), np.random.default_rng(1))
    assert len(levels(network, none)) == 0 and (network.parameters() == before).all()
