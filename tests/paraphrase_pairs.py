"""Hand-written (earlier, later) pairs of synthetic report statements."""

# The later statement is redundant: it adds no new information.
PARAPHRASE_PAIRS = [
    ("Yield increased with the product.", "The product raised yield."),
    ("Alpha lagged the control.", "The untreated check outperformed Alpha."),
    ("Grain moisture dropped.", "Moisture declined."),
    ("Alpha outyielded the control.", "Alpha had a higher yield than the check."),
    ("Yield rose and moisture fell.", "Moisture dropped while yield went up."),
    ("Tissue sulfur is low.", "Tissue sulphur was deficient."),
    ("Yield was above the regional average.", "Yield exceeded the state benchmark."),
    ("The stand was uniform.", "Emergence was consistent."),
    ("Soil pH was 6.40.", "The soil had a pH of 6.4."),
    ("Beta matched the control.", "Beta was on par with the untreated check."),
    ("The treatment did not raise yield.", "Yield didn't increase with the product."),
    ("Potassium levels were adequate.", "K was sufficient."),
    ("Early vigor was strong.", "Overall, vigour was robust."),
    ("Biomass improved by 12 percent.", "Fresh weight rose 12%."),
    ("The control was beaten by Gamma.", "Gamma beat the control."),
    ("Nitrate remained stable.", "Nitrate levels were unchanged."),
    ("Yield rose sharply in the wet plots.", "In the wet plots yield increased."),
    ("Organic matter is high.", "OM was elevated."),
    ("Moisture was lower than average.", "Moisture came in below the regional mean."),
    ("Plant population reached 31,200.", "The stand count was 31200."),
    ("Hail damaged the leaves.", "Notably, hail damaged the leaves."),
    ("Alpha trailed Beta in yield.", "Beta yielded more than Alpha."),
    ("Growth was patchy.", "We observed uneven growth."),
    ("Phosphorus fell short of the benchmark.", "P was below average."),
    ("Delta boosted yields by 4 bu/ac.", "Yield climbed 4 bu/ac with Delta."),
    ("The crop ran out of sulfur.", "Sulfur was deficient."),
    ("Alpha paid off.", "Alpha was worth the money."),
    ("Hail damaged the leaves.", "The leaves were damaged by hail."),
    ("The grain was drier with Beta.", "Beta lowered grain moisture."),
    ("There was no difference between the arms.", "All arms performed alike."),
]

# The later statement is not redundant: dropping it would lose a finding.
NON_PARAPHRASE_PAIRS = [
    ("Yield rose and moisture fell.", "Yield fell and moisture rose."),
    ("Nitrogen is high and sulfur is low.", "Nitrogen is low and sulfur is high."),
    ("Alpha lagged the control.", "The control lagged Alpha."),
    ("Alpha beat Beta.", "Beta beat Alpha."),
    ("Alpha beat the control.", "Alpha matched the control."),
    ("Alpha beat the control.", "Alpha was beaten by the control."),
    ("The product raised yield.", "The product did not raise yield."),
    ("The product may raise yield.", "The product raised yield."),
    ("Yield rose in the north plots.", "Yield rose in the south plots."),
    ("Yield rose.", "Yield rose in the wet plots."),
    ("Yield rose by 4 bu/ac.", "Yield rose by 5 bu/ac."),
    ("Yield rose by 4 bu/ac.", "Yield rose by 4%."),
    ("Nitrogen exceeded sulfur.", "Sulfur exceeded nitrogen."),
    ("Higher nitrogen lowered yield.", "Lower nitrogen raised yield."),
    ("Higher nitrogen lowered yield.", "Higher yield lowered nitrogen."),
    (
        "The stand was uniform but growth was patchy.",
        "The stand was patchy but growth uniform.",
    ),
    ("Soil nitrate is low.", "Soil potassium is low."),
    ("Soil nitrogen is low.", "Tissue nitrogen is low."),
    ("Beans followed maize.", "Maize followed beans."),
    ("CEC was 12.", "OM was 12."),
    ("pH was 6 and CEC was 12.", "pH was 12 and CEC was 6."),
    ("Yield was above average.", "Moisture was above average."),
    ("Yield was above average.", "Yield was above the control."),
    (
        "Alpha raised yield under reduced nitrogen.",
        "Alpha raised yield under full nitrogen.",
    ),
    ("Alpha raised yield but not biomass.", "Alpha raised biomass but not yield."),
    ("Yield rarely rose with Alpha.", "Yield rose with Alpha."),
    ("Sulfur was sufficient.", "Sulfur was insufficient."),
    ("Moisture fell from 18 to 16.", "Moisture fell from 16 to 18."),
    ("Alpha raised yield.", "Did Alpha raise yield?"),
    ("Rain came before planting.", "Rain came after planting."),
    ("Yield loss was high in corn.", "Yield was high in corn."),
    ("Nitrogen deficiency was high in corn.", "Nitrogen was high in corn."),
    (
        "Corn yield rose and soybean moisture rose.",
        "Soybean yield rose and corn moisture rose.",
    ),
    ("The loss of yield was 12.", "Yield was 12."),
    ("The loss in yield was 12.", "Yield was 12."),
    ("The target was 200 for yield.", "Yield was 200."),
    ("The target for yield is 200.", "Yield was 200."),
    ("Yield rose in the wet plots.", "Yield rose."),
    ("Yield rose.", "Yield rose sharply."),
    ("Yield rose slightly.", "Yield rose sharply."),
    ("Yield rose sharply and moisture fell.", "Yield rose and moisture fell sharply."),
    ("Yield rose to 20.", "Yield rose by 20."),
    ("Yield rose without nitrogen.", "Yield did not rise with nitrogen."),
    ("Rain raised runoff.", "Runoff raised rain."),
    (
        "In corn, yield rose; in wheat, yield fell.",
        "In wheat, yield rose; in corn, yield fell.",
    ),
    ("Moisture improved.", "Moisture rose."),
    ("Lodging was worse than the control.", "Lodging was lower than the control."),
    ("Alpha with nitrogen beat Beta.", "Alpha beat Beta with nitrogen."),
    ("Yield rarely rose.", "Yield almost rose."),
    ("Block A was wet.", "The block was wet."),
    ("The cost was $5.", "The cost was €5."),
    ("On sandy ground, yield rose.", "On heavy ground, yield rose."),
    ("Yield rose by 4 bu/ac.", "Yield was higher at 4 bu/ac."),
    ("Moisture was lower by 15%.", "Moisture was lower at 15%."),
    (
        "Yield was 200 bu/ac above the control.",
        "Yield was above the control at 200 bu/ac.",
    ),
    ("Yield was above 200.", "Yield was 200 above."),
    ("Yield rose in 2023.", "Yield rose by 2023."),
    ("Nitrogen fell for 3 weeks.", "Nitrogen fell in 3 weeks."),
    ("Yield rose at 150 lb.", "Yield rose by 150 lb."),
    ("Yield rose with 40 lb.", "Yield rose by 40 lb."),
    ("Stand was 3 by 4.", "Stand was 3 in 4."),
    ("Nitrogen is low.", "Nitrogen is very low."),
    ("Yield fell.", "Yield fell again."),
    ("The average yield was 200.", "The regional average yield was 200."),
    ("Check the stand.", "Control the stand."),
    ("The crew was late.", "The data was late."),
    ("Sulfur was not measured.", "Sulfur was not found."),
    ("No nitrogen was used.", "No nitrogen was found."),
    ("Nitrogen used was 150.", "Nitrogen found was 150."),
    ("Alpha did not beat the control.", "Alpha never beat the control."),
    ("Yield changed by 4.", "Yield changed by −4."),
    ("Yield changed by 4.", "Yield changed by –4."),
    ("Yield was 4.", "Yield was ±4."),
    ("Nitrate was ≥ 20.", "Nitrate was ≤ 20."),
    ("The rate was 5 mg.", "The rate is 5 Mg."),
    ("Alpha+ beat the control.", "Alpha beat the control."),
    ("Yield rose in May.", "Yield may rise."),
    ("Planting was late.", "Plants were late."),
    ("Yield was high.", "Yield was high in IN."),
    ("Yield was high in ON.", "Yield was high in IN."),
    ("Yield was higher compared with Alpha.", "Yield was higher with Alpha."),
    ("Yield was low compared with the control.", "Yield was low with the control."),
    ("Nitrate fell at planting.", "Nitrate lowered planting."),
    ("Lower leaves were yellow.", "Dropped leaves were yellow."),
    ("Alpha beat the control in two fields.", "Alpha beat the control by two fields."),
    ("Rain was short in June.", "Rain came in June."),
    ("There was a frost.", "There was a brief frost."),
    ("The plants were short.", "The plants were level."),
    ("Nitrogen was short.", "Nitrogen remained."),
    ("Alpha did not raise yield.", "Alpha can't raise yield."),
    (
        "Corn without nitrogen beat the control.",
        "Corn beat the control without nitrogen.",
    ),
    ("Alpha was applied with Beta.", "Alpha was applied by Beta."),
]
