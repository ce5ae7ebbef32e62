"""Tests for transport planning on networks that span many blocks. All sites are synthetic."""

import random
from collections import Counter

import pytest

from spokehouse.operators import transport
from tests.builders import make_df
from tests.by_hand import optimal_bike_km


@pytest.fixture
def haulages(monkeypatch):
    """Record the cost of the initial plan and of the plan after each optimisation pass."""
    costs, compute_cost = [], transport._haulage
    monkeypatch.setattr(
        transport,
        "_haulage",
        lambda plan: costs.append(compute_cost(plan)) or costs[-1],
    )
    return costs


def test_initial_plan_is_near_optimal_for_elongated_network(spark, haulages):
    rng = random.Random(3)
    sites = [(-1, 4, 40.9, None), (-2, -4, 40.9, None)]
    for town in range(40):
        net_flows = [
            sign * bikes for bikes in rng.sample(range(1, 30), 4) for sign in (1, -1)
        ]
        for net in net_flows:
            sites.append(
                (
                    len(sites),
                    net,
                    rng.uniform(40.9, 41),
                    -74 - 0.3 * town + rng.uniform(0, 0.05),
                )
            )
    sites_df = make_df(spark, "site bigint, net bigint, lat double, lng double", sites)
    plan = transport.plan_shipments(
        sites_df, block_shipments=40, min_gain=0.1
    ).collect()

    net_shipped = Counter()
    for shipment in plan:
        net_shipped.update(
            {shipment.from_site: shipment.amount, shipment.to_site: -shipment.amount}
        )
    assert (
        net_shipped == {site: net for site, net, _, _ in sites}
        and min(shipment.amount for shipment in plan) > 0
    )
    optimal_cost = optimal_bike_km(sites)
    assert haulages[0] <= 1.1 * optimal_cost and len(haulages) <= 5
    assert (
        sum(shipment.amount * shipment.distance_km for shipment in plan)
        <= 1.05 * optimal_cost
    )
